"""Find days with similar intraday price patterns, across all symbols."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tickloom.functions.clock import DAY, HOUR, millis_to_utc_date
from tickloom.functions.vectors import to_list_array, flatten_lists
from tickloom.operators.returns import compute_hourly_returns
from tickloom.operators.reuse import materialize, repartition_by_keys

_HOURS_PER_DAY = DAY // HOUR
_SHAPE_KEY = ["symbol", "trade_day"]
_MATCH_SCHEMA = "symbol string, trade_day date, match_symbol string, match_day date, similarity double"
_RECALL_SAMPLE_SIZE = 512
_MAX_SCORES_PER_BATCH = 1 << 20


def build_day_shapes(archive: DataFrame, min_moves: int = 3) -> DataFrame:
    """Build a unit vector of 24 hourly returns per symbol and UTC day with at least ``min_moves`` nonzero returns."""
    log_return = col("log_return")
    returns_by_hour = map_from_entries(
        collect_list(struct(pmod("hour_ms", lit(DAY)), log_return))
    )
    hours = sequence(lit(0).cast("long"), lit(DAY - HOUR), lit(HOUR))
    shape = transform(
        hours,
        lambda hour: coalesce(
            try_element_at("by_hour", hour) / col("length"), lit(0.0)
        ),
    )
    return (
        compute_hourly_returns(archive)
        .groupBy("symbol", millis_to_utc_date("hour_ms").alias("trade_day"))
        .agg(
            returns_by_hour.alias("by_hour"),
            sqrt(F.sum(log_return * log_return)).alias("length"),
            count_if(F.abs(log_return) > 1e-9).alias("moves"),
        )
        .filter(col("moves") >= min_moves)
        .select(*_SHAPE_KEY, shape.alias("shape"))
    )


def find_similar_days(
    archive: DataFrame, top_k: int = 5, recall: float = 0.97, cell_shapes: int = 2048
) -> DataFrame:
    """Find the ``top_k`` approximate nearest neighbors of each :func:`build_day_shapes` vector by cosine similarity.

    As in an inverted file (IVF) index, each vector is assigned to the cell of its nearest pivot and probes only the
    nearest few cells. The probe count is calibrated to reach ``recall`` against an exact search on sample queries.
    Large cells are split into tiles of about ``cell_shapes`` candidates and queries each. Similarities are exact, and
    self-matches are excluded. The method is the same at any scale; the cell count grows as sqrt(vector count).
    """
    shapes = materialize(build_day_shapes(archive))
    cells = _nearest_cells(shapes, math.isqrt(shapes.count()) // 2 + 1, top_k, recall)
    probes = shapes.select("*", posexplode(cells).alias("nearness", "cell"))
    is_assigned_cell = col("nearness") == 0
    block_counts = probes.groupBy("cell").agg(
        ceil(count_if(is_assigned_cell) / cell_shapes).alias("resident_parts"),
        ceil(count("*") / cell_shapes).alias("visitor_parts"),
    )
    probes = probes.join(broadcast(block_counts), "cell")
    rank_window = Window.partitionBy(_SHAPE_KEY).orderBy(
        desc("similarity"), "match_symbol", "match_day"
    )
    return (
        _group_by_tile(probes, "visitor_part", "resident_part")
        .cogroup(
            _group_by_tile(
                probes.filter(is_assigned_cell), "resident_part", "visitor_part"
            )
        )
        .applyInArrow(
            lambda queries, candidates: _match_tile(queries, candidates, top_k + 1),
            _MATCH_SCHEMA,
        )
        .filter(
            (col("symbol") != col("match_symbol"))
            | (col("trade_day") != col("match_day"))
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k)
        .drop("rank")
    )


def _group_by_tile(
    probes: DataFrame, hashed_col: str, replicated_col: str
) -> GroupedData:
    """Hash each row to one block on its side of the cogroup, and replicate it for every block on the other side."""
    hashed_block = pmod(xxhash64(*_SHAPE_KEY), f"{hashed_col}s").alias(hashed_col)
    replicated_blocks = explode(sequence(lit(0), col(f"{replicated_col}s") - 1)).alias(
        replicated_col
    )
    tile_keys = ["cell", "resident_part", "visitor_part"]
    # Fresh aliases avoid ambiguous column references, since both sides derive from the same DataFrame.
    aliased_columns = (col(name).alias(name) for name in [*_SHAPE_KEY, "shape", "cell"])
    return repartition_by_keys(
        probes.select(*aliased_columns, hashed_block, replicated_blocks), *tile_keys
    ).groupBy(tile_keys)


def _match_tile(queries: pa.Table, candidates: pa.Table, top_k: int) -> pa.Table:
    query_idx, candidate_idx, similarity = _top_k_matches(
        _to_matrix(queries["shape"]), _to_matrix(candidates["shape"]), top_k
    )
    key_columns = (
        queries.select(_SHAPE_KEY).take(query_idx).columns
        + candidates.select(_SHAPE_KEY).take(candidate_idx).columns
    )
    return pa.table(
        [*key_columns, similarity],
        [*_SHAPE_KEY, "match_symbol", "match_day", "similarity"],
    )


def _nearest_cells(
    shapes: DataFrame, cell_count: int, top_k: int, recall: float
) -> Column:
    """Return the cells to probe for each vector, starting with its assigned cell."""
    sample = _to_matrix(
        shapes.orderBy(F.hash(*_SHAPE_KEY))
        .limit(cell_count + _RECALL_SAMPLE_SIZE)
        .toArrow()["shape"]
    )
    pivots, sample_queries = sample[:cell_count], sample[cell_count:]
    # Deduplicate pivots so that each cell contains its own pivot; top_k + 1 probes then always find enough neighbors.
    pivots = pivots[~np.tril(pivots @ pivots.T > 1 - 1e-9, -1).any(axis=1)]

    def run_exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = np.argsort(np.argsort(-sample_queries @ pivots.T))
        for batch in batches:
            candidates = _to_matrix(batch["shape"])
            query_idx, candidate_idx, similarity = _top_k_matches(
                sample_queries, candidates, top_k + 1
            )
            _, assigned_cells, _ = _top_k_matches(candidates[candidate_idx], pivots, 1)
            yield pa.record_batch(
                [query_idx, similarity, cell_ranks[query_idx, assigned_cells]],
                ["trial", "similarity", "nearness"],
            )

    # Skip rank 1, which is the sample query's self-match.
    required_cell_rank = (
        shapes.select("shape")
        .mapInArrow(
            run_exact_search, "trial bigint, similarity double, nearness bigint"
        )
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("trial").orderBy(desc("similarity"), "nearness")
            ),
        )
        .filter((col("rank") > 1) & (col("rank") <= top_k + 1))
        .agg(percentile_approx("nearness", recall))
        .first()[0]
    )
    probe_count = min(len(pivots), max(required_cell_rank or 0, top_k) + 1)

    @arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        _, cell_ids, _ = _top_k_matches(_to_matrix(vectors), pivots, probe_count)
        return to_list_array(
            cell_ids.astype(np.int32), np.full(len(vectors), probe_count)
        )

    return find_nearest_cells("shape")


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(shapes).reshape(-1, _HOURS_PER_DAY)


def _top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, candidate indices, dot products) for each query's ``top_k`` matches, best first."""
    top_k = min(top_k, len(candidates))
    indices = np.zeros((len(queries), top_k), np.int64)
    scores = np.zeros((len(queries), top_k))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(candidates)))
    for start in range(0, len(queries) if top_k else 0, batch_size):
        products = queries[start : start + batch_size] @ candidates.T
        indices[start : start + batch_size] = np.argpartition(products, -top_k)[
            :, -top_k:
        ]
        scores[start : start + batch_size] = np.take_along_axis(
            products, indices[start : start + batch_size], 1
        )
    order = np.argsort(-scores)
    indices = np.take_along_axis(indices, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    return (
        np.repeat(np.arange(len(queries)), top_k),
        indices.ravel(),
        np.clip(scores.ravel(), -1, 1),
    )
