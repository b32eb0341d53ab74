"""Approximate nearest neighbour search by cosine similarity, with one :mod:`~tickloom.llm.proximity_graph` per shard.

Vectors are hash-partitioned by id, which also avoids skew from duplicate vectors. Each block of queries searches every
shard, and the per-shard top results are merged. A task holds one shard and one block, regardless of table size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickloom.functions.vectors import to_list_array, list_lengths, flatten_lists
from tickloom.llm.common.runs import positions_in_run, run_starts
from tickloom.llm.common.scratch import write_table
from tickloom.llm.common.words import mix64
from tickloom.llm.proximity_graph import (
    SEARCH_BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
)
from tickloom.operators.reuse import materialize, repartition_by_keys

_NODES_SCHEMA = "dimensions int, shard int, node int, vec_ids array<bigint>, embedding array<double>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_SHARDS = 2


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per distinct vector in each shard, holding its ids and adjacency list.

    Input tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or
    if its vector is null, empty or all zeros or has a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Only vectors of the same dimension are compared.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: str,
        shard_rows: int = 8192,
        settings: GraphSettings = GraphSettings(),
    ) -> "GraphIndex":
        """Index all valid vectors, about ``shard_rows`` per shard, and save to ``location``, which must be unused."""

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            ids = np.asarray(table["vec_id"])
            unique_vectors, first_indices, inverse = np.unique(
                _embedding_matrix(table), axis=0, return_index=True, return_inverse=True
            )
            order = np.argsort(mix64(ids[first_indices].view(np.uint64)))
            unique_vectors = unique_vectors[order]
            node_ids = np.argsort(order)[inverse.ravel()]
            edges = build_graph(_unit(unique_vectors), settings)
            columns = {
                "dimensions": table["dimensions"][: len(unique_vectors)],
                "shard": table["shard"][: len(unique_vectors)],
                "node": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": to_list_array(
                    ids[np.argsort(node_ids, kind="stable")], np.bincount(node_ids)
                ),
                "embedding": to_list_array(
                    unique_vectors, np.full(*unique_vectors.shape)
                ),
                "edges": to_list_array(edges, np.full(*edges.shape)),
            }
            return pa.table(columns)

        num_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
        partitioned = repartition_by_keys(
            _filter_valid_vectors(vectors).withColumn(
                "shard", _hash_partition_id(num_shards)
            ),
            "dimensions",
            "shard",
        )
        return cls(
            write_table(
                partitioned.groupBy("dimensions", "shard").applyInArrow(
                    build_shard, _NODES_SCHEMA
                ),
                location,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "GraphIndex":
        return cls(spark.read.schema(_NODES_SCHEMA).parquet(location))

    def search(
        self,
        queries: DataFrame,
        count: int,
        beam_width: int = 128,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``count`` nearest vectors found per query.

        The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id. A
        query never matches its own id. It returns fewer rows if there are too few vectors, and none if the index is
        empty. A larger ``beam_width`` improves recall but takes longer.
        """

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not nodes.num_rows or not query_block.num_rows:
                return _RESULT_SCHEMA.empty_table()
            shard = _Shard(nodes.sort_by("node"))
            batches = query_block.combine_chunks().to_batches(SEARCH_BATCH_SIZE)
            return pa.concat_tables(
                shard.nearest(batch, count + 1, max(beam_width, count + 1))
                for batch in batches
            )

        queries = materialize(_filter_valid_vectors(queries))
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        last_shard = self.nodes.agg(F.max("shard")).first()[0] or 0
        keys = ("dimensions", "shard", "block")
        nodes = self.nodes.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        query_blocks = queries.withColumn("block", _hash_partition_id(num_blocks))
        query_blocks = query_blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(last_shard)))
        )
        cogrouped = (
            repartition_by_keys(nodes, *keys)
            .groupBy(*keys)
            .cogroup(repartition_by_keys(query_blocks, *keys).groupBy(*keys))
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = candidates.filter(col("query_id") != col("vec_id")).withColumn(
            "rank", rank
        )
        return ranked.filter(col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score"
        )


class _Shard:
    def __init__(self, nodes: pa.Table) -> None:
        self._vectors = _rescale_vectors(_embedding_matrix(nodes))
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._points = _unit(self._vectors)
        self._edges = flatten_lists(nodes["edges"]).reshape(nodes.num_rows, -1)
        self._ids = flatten_lists(nodes["vec_ids"])
        self._id_counts = list_lengths(nodes["vec_ids"])

    def nearest(self, queries: pa.RecordBatch, count: int, beam_width: int) -> pa.Table:
        """Find each query's top ``count`` nodes by beam search, and return up to ``count`` vector ids per node."""
        query_vectors = _rescale_vectors(_embedding_matrix(queries))
        num_nodes = len(self._points)
        candidates = beam_search(
            self._points, self._edges, _unit(query_vectors), beam_width, num_nodes
        )
        nodes = np.minimum(candidates, num_nodes - 1)
        id_offsets = run_starts(self._id_counts)
        dot_products = np.array(
            [
                (self._vectors[row] * query).sum(axis=1)
                for row, query in zip(nodes, query_vectors)
            ]
        )
        cosines = dot_products / (
            self._lengths[nodes] * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        )
        order = np.lexsort(
            (self._ids[id_offsets[nodes]], -cosines, candidates == num_nodes)
        )[:, :count]

        query_idx, rank_idx = np.nonzero(
            np.take_along_axis(candidates, order, axis=1) < num_nodes
        )
        top_nodes = nodes[query_idx, order[query_idx, rank_idx]]
        scores = cosines[query_idx, order[query_idx, rank_idx]]
        id_counts = np.minimum(self._id_counts[top_nodes], count)
        ids = self._ids[
            np.repeat(id_offsets[top_nodes], id_counts) + positions_in_run(id_counts)
        ]
        return pa.table(
            [
                queries["vec_id"].take(query_idx.repeat(id_counts)),
                ids,
                scores.repeat(id_counts),
            ],
            schema=_RESULT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_lists(table["embedding"]).reshape(table.num_rows, -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which prevents overflow when squaring and preserves cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
