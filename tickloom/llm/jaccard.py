"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency over the whole corpus. Prune documents that have too many unshared
   shingles to reach the threshold, and keep only the shared shingles of the rest.
2. Deduplicate documents with identical shingle sets into a single node.
3. Index nodes by their prefix :mod:`~tickloom.llm.signatures`, and verify candidate pairs against their full sets.

Grouping does not require enumerating every similar pair. Each node is first verified against one anchor node per
signature, which connects a large cluster of near duplicates in linear work. Only candidates that are still in
different groups are then paired, so no edge that affects the connected components is missed.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
)
from pyspark.sql.types import StructType

from tickloom.functions.batches import split_batches
from tickloom.functions.vectors import to_list_array
from tickloom.llm.common.chunks import slice_by_bytes
from tickloom.llm.common.runs import (
    run_length_encode,
    run_ids,
    positions_in_run,
    run_starts,
    run_sums,
)
from tickloom.llm.common.scratch import ScratchDir, materialize
from tickloom.llm.common.sharded import (
    SHARD_CHUNK_SCHEMA,
    Blocks,
    LookupResult,
    ShardedTable,
    pack_shard_chunks,
    write_sums,
)
from tickloom.llm.common.words import split_on_whitespace, extend_hashes, mix64
from tickloom.llm.signatures import compute_prefix_signatures
from tickloom.operators.components import find_connected_components
from tickloom.operators.reuse import repartition_by_keys

_PROFILE_SCHEMA = "n_shingles bigint, print_a bigint, print_b bigint, shingles array<bigint>, frequencies array<bigint>"
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_SETS_PER_BATCH = 256
_BYTES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle size in words, and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"a shingle needs a word, and the threshold must be above 0 and at most 1, got {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, the ``carry`` columns, ``n_shingles``, ``component_id`` and ``is_first`` for each input row.
    ``component_id`` is the minimum ``doc_id`` in the component, including the row's own. ``is_first`` marks exactly one
    row per group, a row with that id.

    A text shorter than the shingle size yields one shingle. A null or blank text yields none and matches nothing.
    Texts are never truncated. Repeated rows are treated like any other duplicates. A row with a null ``doc_id`` matches
    as usual but never supplies the component id. Other columns are ignored, and empty input gives an empty result.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        index = _SimilarityJoinIndex(documents, settings, carry, scratch)
        grouped = scratch.store(_with_group(index.members, index.leaders()))
        first_row = coalesce(min_by("row", "doc_id"), F.min("row"))
        representatives = grouped.groupBy("group").agg(
            F.min("doc_id").alias("least_id"), first_row.alias("first_row")
        )
        assignments = grouped.join(scratch.store(representatives), "group").select(
            "row", "least_id", "first_row"
        )
        result = index.profiles.join(assignments, "row", "left").select(
            "doc_id",
            *(col("carried")[name].alias(name) for name in carry),
            "n_shingles",
            coalesce("least_id", "doc_id").alias("component_id"),
            (coalesce("first_row", "row") == col("row")).alias("is_first"),
        )
        return materialize(result, "near-duplicate-groups")


def find_similar_pairs(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their sets.

    Pairs have ``class_id``, a greater ``other_class_id`` and their ``jaccard`` similarity. The mapping has ``doc_id``
    and ``class_id``, the minimum id with the same set. Input is handled as in :func:`find_near_duplicate_groups`.
    Prefer that function unless the pairs themselves are needed, as their number is quadratic among near duplicates.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        index = _SimilarityJoinIndex(documents, settings, (), scratch)
        classes = scratch.store(
            index.members.groupBy("node").agg(F.min("doc_id").alias("class_id"))
        )
        singleton_entries = index.entries.withColumn("group", col("node"))
        pairs = index.verified(index.candidates(singleton_entries, singleton_entries))
        pairs = pairs.join(classes, "node").join(
            classes.toDF("other", "other_id"), "other"
        )
        id_cols = ("class_id", "other_id")
        pairs = pairs.select(
            least(*id_cols).alias("class_id"),
            greatest(*id_cols).alias("other_class_id"),
            "jaccard",
        )
        members = index.profiles.join(
            index.members.drop("doc_id").join(classes, "node"), "row", "left"
        )
        members = members.select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id")
        )
        return materialize(pairs, "similar-pairs"), materialize(members, "set-classes")


class _SimilarityJoinIndex:
    """Intermediate tables of a similarity join. Both join sides are materialized so Spark can split skewed keys.

    ``profiles`` has every input ``row``. ``members`` maps each unpruned row to its ``node``, and ``sets`` holds each
    node's shingles. ``entries`` holds the signatures a node shares with other nodes, each with its ``anchor`` node.
    """

    def __init__(
        self,
        documents: DataFrame,
        settings: SimilaritySettings,
        carry: tuple[str, ...],
        scratch: ScratchDir,
    ) -> None:
        self._similarity = settings
        self._scratch = scratch
        texts = documents.select(
            "doc_id", struct("doc_id", *carry).alias("carried"), "text"
        )
        profiles = _build_profiles(
            Blocks.write(texts, scratch.location()), settings, scratch.location()
        )
        self.profiles = scratch.store(
            profiles.withColumn("row", monotonically_increasing_id())
        )

        non_empty = self.profiles.filter(F.size("shingles") > 0)
        aggs = [
            min_by(name, "row").alias(name)
            for name in ("n_shingles", "shingles", "frequencies")
        ]
        sets = (
            repartition_by_keys(non_empty, *_FINGERPRINT_COLUMNS)
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("row").alias("node"), *aggs)
        )
        self.sets = scratch.store(sets)
        members = self.profiles.join(
            self.sets.select(*_FINGERPRINT_COLUMNS, "node"), _FINGERPRINT_COLUMNS
        )
        self.members = members.select("row", "doc_id", "node")

        postings = scratch.store(_build_postings(self.sets, settings.ratio))
        self.entries = scratch.store(
            postings.join(scratch.store(_select_anchors(postings)), "signature")
        )

    def leaders(self) -> DataFrame:
        """Map each ``node`` to its ``leader``, the minimum node in its component. Leaders themselves are omitted."""
        anchor_candidates = self.entries.filter(
            (col("node") != col("anchor"))
            & self._may_link(col("anchor_room"), col("anchor_size"))
        )
        anchor_edges = self.verified(
            _distinct_pairs(anchor_candidates, "node", "anchor")
        )
        leaders = find_connected_components(anchor_edges.select("node", "other"))

        entries = self._scratch.store(_with_group(self.entries, leaders))
        anchor_groups = entries.filter(col("node") == col("anchor")).select(
            "signature", col("group").alias("central")
        )
        unmatched = entries.join(anchor_groups, "signature").filter(
            col("group") != col("central")
        )
        cross_group_edges = self.verified(
            self.candidates(self._scratch.store(unmatched), entries)
        ).select("node", "other")
        return (
            leaders
            if cross_group_edges.isEmpty()
            else find_connected_components(leaders.union(cross_group_edges))
        )

    def candidates(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return pairs of nodes in different groups that share a signature and pass the overlap upper-bound filter."""
        targets = entries.select(
            "signature", struct("node", "group", "room", "size").alias("to")
        )
        is_candidate = (col("group") != col("to.group")) & self._may_link(
            col("to.room"), col("to.size")
        )
        return _distinct_pairs(
            probes.join(targets, "signature").filter(is_candidate), "node", "to.node"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the threshold, with their ``jaccard`` similarity."""
        sets = self.sets.select("node", "n_shingles", "shingles")
        joined = self._scratch.store(pairs).join(
            sets.toDF("other", "other_size", "other_shingles"), "other"
        )
        overlap = (
            F.size(array_intersect("shingles", "other_shingles"))
            .cast("bigint")
            .alias("overlap")
        )
        pair_overlaps = joined.join(sets, "node").select(
            "node", "other", "n_shingles", "other_size", overlap
        )
        overlap = col("overlap")
        size = col("n_shingles")
        other_size = col("other_size")
        matches = self._scratch.store(pair_overlaps).filter(
            self._similarity.reached(overlap, size, other_size)
        )
        return matches.select(
            "node", "other", (overlap / (size + other_size - overlap)).alias("jaccard")
        )

    def _may_link(self, other_max_overlap: Column, other_size: Column) -> Column:
        return self._similarity.reached(
            least("room", other_max_overlap), col("size"), other_size
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text.

    Hashing uses many times the memory of its input, so texts are processed in small slices.
    """
    shingles, sizes = zip(
        *(
            _shingle_slice(chunk, shingle_words)
            for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH)
        )
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _shingle_slice(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    ends = np.cumsum(words.per_text)
    # Pad non-empty texts shorter than a shingle with the sentinel hash 0, so they yield one shingle.
    padding = np.where(
        words.per_text > 0, np.maximum(shingle_words - words.per_text, 0), 0
    )
    hashes = np.insert(hashes, np.repeat(ends, padding), 0)
    lengths = words.per_text + padding
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = extend_hashes(shingles[:-1], hashes[offset:])

    starts = run_starts(lengths)
    counts = np.maximum(lengths - shingle_words + 1, 0)
    distinct_mask = np.zeros(len(hashes), bool)
    for start, stop in zip(
        starts[counts > 0].tolist(), (starts + counts)[counts > 0].tolist()
    ):
        shingles[start:stop].sort()
        distinct_mask[start] = True
        distinct_mask[start + 1 : stop] = (
            shingles[start + 1 : stop] != shingles[start : stop - 1]
        )
    return shingles[distinct_mask[: len(shingles)]], run_sums(
        distinct_mask.astype(np.int64), lengths
    )


def _build_profiles(
    blocks: Blocks, settings: SimilaritySettings, location: str
) -> DataFrame:
    """Compute each document's shingle count and, unless it is pruned, a 128-bit fingerprint of its shingle set.

    In each block, the first document with a given fingerprint also lists its shared shingles by ascending frequency.
    """
    num_shards = blocks.shards
    threshold = settings.ratio

    def extract_keys(documents: pa.RecordBatch) -> np.ndarray:
        return shingle_sets(documents["text"], settings.shingle_words)[0]

    def profile_block(
        documents: pa.RecordBatch, lookup_results: list[LookupResult]
    ) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(documents["text"], settings.shingle_words)
        frequencies = lookup_results[0].at(shingles)
        n_shared = run_sums(np.sign(frequencies), sizes)
        is_pruned = (sizes == 0) | (
            n_shared * threshold.denominator < sizes * threshold.numerator
        )
        mixed_hashes = mix64(shingles)
        fingerprints = np.column_stack(
            [run_sums(mixed_hashes, sizes), run_sums(mix64(mixed_hashes), sizes)]
        ).view(np.int64)

        is_first = np.zeros(len(sizes), bool)
        is_first[np.unique(fingerprints, axis=0, return_index=True)[1]] = True
        is_first &= ~is_pruned
        indices = np.repeat(
            run_starts(sizes)[is_first], sizes[is_first]
        ) + positions_in_run(sizes[is_first])
        indices = indices[frequencies[indices] > 0]
        lengths = n_shared * is_first
        indices = indices[np.lexsort((frequencies[indices], run_ids(lengths)))]
        profile_columns = {
            "n_shingles": sizes,
            "print_a": pa.array(fingerprints[:, 0], mask=is_pruned),
            "print_b": pa.array(fingerprints[:, 1], mask=is_pruned),
            "shingles": to_list_array(shingles[indices].view(np.int64), lengths),
            "frequencies": to_list_array(frequencies[indices], lengths),
        }
        return pa.record_batch(
            {"doc_id": documents["doc_id"], "carried": documents["carried"]}
            | profile_columns
        )

    chunks = blocks.map(
        lambda documents: pack_shard_chunks(
            *run_length_encode(np.sort(extract_keys(documents))), num_shards
        ),
        SHARD_CHUNK_SCHEMA,
    )
    shared_counts = write_sums(
        chunks,
        num_shards,
        "i8",
        location,
        lambda keys, counts: (keys[counts > 1], counts[counts > 1]),
    )
    schema = StructType(
        [
            blocks.schema["doc_id"],
            blocks.schema["carried"],
            *StructType.fromDDL(_PROFILE_SCHEMA),
        ]
    )
    return blocks.consult(
        [(ShardedTable(shared_counts, num_shards, "i8"), extract_keys)],
        profile_block,
        schema,
    )


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SETS_PER_BATCH):
            node_signatures = [
                compute_prefix_signatures(
                    np.asarray(tokens.values).view(np.uint64),
                    np.asarray(counts.values),
                    size,
                    threshold,
                )
                for tokens, counts, size in zip(
                    batch["shingles"], batch["frequencies"], batch["size"].to_pylist()
                )
            ]
            signatures, max_overlaps = zip(*node_signatures)
            nodes = batch.select(["node", "size"]).take(
                run_ids(np.fromiter(map(len, max_overlaps), int))
            )
            columns = [
                np.concatenate(signatures).view(np.int64),
                np.concatenate(max_overlaps),
                *nodes.columns,
            ]
            yield pa.record_batch(columns, ["signature", "room", "node", "size"])

    node_sets = sets.select(
        "node", col("n_shingles").alias("size"), "shingles", "frequencies"
    )
    return node_sets.mapInArrow(
        generate_postings, "signature bigint, room bigint, node bigint, size bigint"
    )


def _select_anchors(postings: DataFrame) -> DataFrame:
    """For each shared signature, select the node with the fewest rarer tokens, as it is most likely the original."""
    sort_key = shiftleft(col("size") - col("room"), 32) + F.hash("node")
    anchors = postings.groupBy("signature").agg(
        count("*").alias("nodes"),
        min_by("node", sort_key).alias("anchor"),
        min_by("room", sort_key).alias("anchor_room"),
        min_by("size", sort_key).alias("anchor_size"),
    )
    return anchors.filter(col("nodes") > 1).drop("nodes")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("node"),
        greatest(left_col, right_col).alias("other"),
    ).distinct()


def _with_group(df: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        df.join(leaders, "node", "left")
        .withColumn("group", coalesce("leader", "node"))
        .drop("leader")
    )
