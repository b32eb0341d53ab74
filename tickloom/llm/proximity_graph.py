"""Directed proximity graph for a single shard, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each new point, robust pruning selects
a diverse subset, and reverse edges are added. Searches are vectorized across the batch, one hop per iteration.
Points must be unit vectors. The index ``len(points)`` is the sentinel for an empty slot.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.common.runs import run_length_encode, positions_in_run

SEARCH_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than its source is.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2

    def __post_init__(self) -> None:
        if min(self.degree, self.build_beam, self.relaxation) < 1:
            raise ValueError(
                f"degree, beam and relaxation must be at least 1, got {self}"
            )


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency list of each point. The points must be in random order.

    Each point also gets an edge to its successor, so every point is reachable, even from within a tight cluster.
    """
    n_points, degree = len(points), settings.degree
    # Buffer reverse edges in spare columns to amortize the cost of re-pruning.
    edges = np.full((n_points, degree + degree // 2 + 1), n_points, np.int32)
    n_inserted = 1
    while n_inserted < n_points:
        new_nodes = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + SEARCH_BATCH_SIZE, n_points)
        )
        candidates = beam_search(
            points, edges, points[new_nodes], settings.build_beam, n_inserted
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_edges(
            points,
            edges,
            edges[new_nodes, :degree].ravel(),
            np.repeat(new_nodes, degree),
            settings,
        )
        n_inserted += len(new_nodes)
    _reprune_nodes(points, edges, np.flatnonzero(edges[:, degree] < n_points), settings)
    successors = (np.arange(n_points, dtype=np.int32)[:, None] + 1) % n_points
    return np.hstack(
        [
            successors,
            np.where(edges[:, :degree] == successors, n_points, edges[:, :degree]),
        ]
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    n_inserted: int,
) -> np.ndarray:
    """Find ``beam_width`` approximate nearest neighbours per query by expanding the nearest unvisited point."""
    n_points = len(points)
    row_indices = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n_points + 1), bool)
    seen[:, n_points] = True
    beam = np.full((len(queries), beam_width), n_points, np.int32)
    beam_scores = np.full(beam.shape, -np.inf, np.float32)
    unvisited = np.zeros(beam.shape, bool)
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, n_inserted), dtype=np.int32), (len(queries), 1)
    )
    active = row_indices[:, 0]
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        seen[active[:, None], candidates] = True
        similarities = (
            points.take(candidates, axis=0, mode="clip") @ queries[active, :, None]
        )[..., 0]
        merged_scores = np.hstack(
            [beam_scores[active], np.where(is_new, similarities, -np.inf)]
        )
        top_k = (
            row_indices[: len(active)],
            np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam_width],
        )
        beam_scores[active] = merged_scores[top_k]
        beam[active] = np.hstack([beam[active], candidates])[top_k]
        unvisited[active] = np.hstack([unvisited[active], is_new])[top_k]

        active = active[unvisited[active].any(axis=1)]
        nearest = unvisited[active].argmax(axis=1)
        unvisited[active, nearest] = False
        candidates = edges[beam[active, nearest]]
    return beam


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """For each source, repeatedly select the nearest candidate and prune the candidates it occludes."""
    n_points = len(points)
    row_indices = np.arange(len(sources))
    vectors = points.take(candidates, axis=0, mode="clip")
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    source_distances = np.where(
        candidates < n_points, 1 - (vectors @ points[sources, :, None])[..., 0], np.inf
    )
    scaled_pair_distances = (
        1 - vectors @ vectors.transpose(0, 2, 1)
    ) * settings.relaxation**2
    neighbours = np.full((len(sources), settings.degree), n_points, np.int32)
    for slot in range(settings.degree):
        nearest = source_distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(source_distances[row_indices, nearest]),
            candidates[row_indices, nearest],
            n_points,
        )
        source_distances[
            scaled_pair_distances[row_indices, nearest] <= source_distances
        ] = np.inf
        source_distances[row_indices, nearest] = np.inf
    return neighbours


def _add_edges(
    points: np.ndarray,
    edges: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Append edges in place, re-pruning nodes with full adjacency lists until all edges have been processed."""
    order = np.argsort(sources, kind="stable")[
        : np.count_nonzero(sources < len(points))
    ]
    sources, targets = sources[order], targets[order]
    while len(sources):
        columns = np.count_nonzero(
            edges[sources] < len(points), axis=1
        ) + positions_in_run(run_length_encode(sources)[1])
        fits = columns < edges.shape[1]
        edges[sources[fits], columns[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        _reprune_nodes(points, edges, run_length_encode(sources)[0], settings)


def _reprune_nodes(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    for batch_start in range(0, len(nodes), SEARCH_BATCH_SIZE):
        sources = nodes[batch_start : batch_start + SEARCH_BATCH_SIZE]
        edges[sources, : settings.degree] = robust_prune(
            points, sources, edges[sources], settings
        )
        edges[sources, settings.degree :] = len(points)
