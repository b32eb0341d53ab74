"""Corpus-wide aggregation by 64-bit key, such as n-gram counts, and per-document lookups of the aggregates.

A corpus has about as many n-grams as words, too many to store one per row. Documents are therefore stored in blocks
of a few megabytes. Each block pre-aggregates its keys, so even a hot key is emitted only once per block, and outputs
one compressed chunk per shard of the key space. Lookups route keys the same way and return the values to the block.
The numbers of blocks and shards scale with the corpus, so a task holds one block or shard regardless of corpus size.
Both are stored in bucketed tables, and only the chunks are shuffled.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from tickloom.llm.common.chunks import release_memory, rebatch_by_bytes
from tickloom.llm.common.runs import run_length_encode, run_starts, run_sums
from tickloom.llm.common.scratch import write_table

BLOCK_BYTES = "spark.tickloom.blockBytes"
_DEFAULT_BLOCK_BYTES = 12 << 20
_MIN_SHARDS = 4

SHARD_CHUNK_SCHEMA = "shard int, keys binary, values binary"

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class ShardedTable:
    """A table with one row of sorted keys and their values per shard. ``dtype`` is the NumPy dtype of the values."""

    rows: DataFrame
    shards: int
    dtype: str


@dataclass(frozen=True)
class LookupResult:
    """The values for the distinct keys requested by a block, in key order. Missing keys map to zero."""

    values: np.ndarray

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's value. ``keys`` must be exactly the requested keys, in any order, duplicates allowed."""
        order = np.argsort(keys)
        values = np.empty((len(keys), *self.values.shape[1:]), self.values.dtype)
        values[order] = np.repeat(
            self.values, run_length_encode(keys[order])[1], axis=0
        )
        return values


@dataclass(frozen=True)
class Blocks:
    """Documents with the given ``schema``, stored in blocks. Rows flagged in the ``hidden`` column are skipped."""

    rows: DataFrame
    schema: StructType
    shards: int
    hidden: str | None = None

    @classmethod
    def write(cls, documents_df: DataFrame, location: str) -> "Blocks":
        """Write documents in blocks of about ``spark.tickloom.blockBytes`` bytes of ``text``, without a shuffle."""
        block_bytes = int(
            documents_df.sparkSession.conf.get(BLOCK_BYTES, str(_DEFAULT_BLOCK_BYTES))
        )
        documents_df = documents_df.withColumn("text", col("text").cast("string"))

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    batch.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as writer:
                    writer.write(batch)
                yield pa.record_batch(
                    {
                        "size": [batch["text"].nbytes],
                        "documents": [sink.getvalue().to_pybytes()],
                    }
                )

        blocks_df = documents_df.mapInArrow(
            serialize_blocks, "size bigint, documents binary"
        )
        stored_df = write_table(
            blocks_df.withColumn("block", monotonically_increasing_id()),
            location,
            bucket_by="block",
        )
        num_shards = max(
            _MIN_SHARDS,
            math.ceil((stored_df.agg(F.sum("size")).first()[0] or 0) / block_bytes),
        )
        return cls(stored_df.drop("size"), documents_df.schema, num_shards)

    def without(self, flag_col: str) -> "Blocks":
        """Return a view of the documents where ``flag_col`` is false."""
        return replace(self, hidden=flag_col)

    def map(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and add the source ``block`` id to the output rows."""
        exclude_col = self.hidden

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["documents"]):
                    result = _release_memory_and_return(
                        func(_read_block(payload, exclude_col))
                    )
                    yield result.append_column(
                        "block", pa.repeat(block_id, len(result))
                    )

        return self.rows.mapInArrow(map_blocks, f"{schema}, block bigint")

    def consult(
        self,
        lookups: Sequence[tuple[ShardedTable, KeyExtractor]],
        func: Callable[[pa.RecordBatch, list[LookupResult]], pa.RecordBatch],
        schema: str | StructType,
    ) -> DataFrame:
        """Look up each block's keys in each table, then apply ``func`` to the block's documents and lookup results."""
        exclude_col = self.hidden
        dtypes = [table.dtype for table, _ in lookups]
        response_dfs = [
            self._ask(*lookup).withColumn("lookup", lit(index))
            for index, lookup in enumerate(lookups)
        ]

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            results = [
                LookupResult(
                    _unpack(
                        responses.filter(pc.equal(responses["lookup"], index))[
                            "values"
                        ],
                        dtype,
                    )[0]
                )
                for index, dtype in enumerate(dtypes)
            ]
            return pa.table(
                _release_memory_and_return(
                    func(_read_block(block["documents"][0], exclude_col), results)
                )
            )

        responses_by_block = functools.reduce(DataFrame.union, response_dfs).groupBy(
            "block"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(process_block, schema)
        )

    def _ask(self, table: ShardedTable, extract_keys: KeyExtractor) -> DataFrame:
        num_shards, dtype = table.shards, table.dtype

        def build_requests(documents: pa.RecordBatch) -> pa.RecordBatch:
            keys = run_length_encode(np.sort(extract_keys(documents)))[0]
            shard_ids, lengths = _shard_runs(keys, num_shards)
            return pa.record_batch(
                {"shard": shard_ids, "keys": _pack_keys(keys, lengths)}
            )

        def look_up_keys(shard: pa.Table, requests: pa.Table) -> pa.Table:
            keys, values = unpack_shard_chunks(shard, dtype)
            requested_keys, lengths = _unpack_keys(requests["keys"])
            matched_values = np.zeros(len(requested_keys), dtype)
            if len(keys):
                indices = np.searchsorted(keys[:-1], requested_keys)
                matched_values = values[indices]
                matched_values[keys[indices] != requested_keys] = 0
            return requests.select(["block", "shard"]).append_column(
                "values", _pack(matched_values, lengths)
            )

        requests_by_shard = self.map(build_requests, "shard int, keys binary").groupBy(
            "shard"
        )
        cogrouped = table.rows.groupBy("shard").cogroup(requests_by_shard)
        return cogrouped.applyInArrow(
            look_up_keys, "block bigint, shard int, values binary"
        )


def pack_shard_chunks(
    keys: np.ndarray, values: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack distinct sorted keys and their values into ``SHARD_CHUNK_SCHEMA`` rows."""
    shard_ids, lengths = _shard_runs(keys, num_shards)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "keys": _pack_keys(keys, lengths),
            "values": _pack(values, lengths),
        }
    )


def unpack_shard_chunks(
    chunks: pa.Table | pa.RecordBatch, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_keys(chunks["keys"])[0], _unpack(chunks["values"], dtype)[0]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    distinct_keys, lengths = run_length_encode(keys[order])
    return distinct_keys, run_sums(values[order], lengths)


def write_sums(
    chunks_df: DataFrame,
    num_shards: int,
    dtype: str,
    location: str,
    postprocess: Callable[
        [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ] = lambda keys, sums: (keys, sums),
) -> DataFrame:
    """Sum values by key, apply ``postprocess`` to each shard's keys and sums, and write a table bucketed by shard."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            _release_memory_and_return(
                pack_shard_chunks(
                    *postprocess(*sum_by_key(*unpack_shard_chunks(shard, dtype))),
                    num_shards,
                )
            )
        )

    sums_df = (
        chunks_df.select("shard", "keys", "values")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, SHARD_CHUNK_SCHEMA)
    )
    return write_table(sums_df, location, bucket_by="shard")


def _release_memory_and_return(result: pa.RecordBatch) -> pa.RecordBatch:
    """Release the memory used to process a block or shard, then return ``result`` unchanged."""
    release_memory()
    return result


def _read_block(payload: pa.BinaryScalar, exclude_col: str | None) -> pa.RecordBatch:
    batch = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
    return batch.filter(pc.invert(batch[exclude_col])) if exclude_col else batch


def _shard_runs(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shard ids and their key counts. Shards are equal key ranges, so sorted keys are already grouped."""
    shift = np.uint64(32)
    return run_length_encode(
        ((keys >> shift) * np.uint64(num_shards) >> shift).astype(np.int32)
    )


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte-shuffle and compress each run. Grouping bytes by significance lets the unused ones compress away."""
    width = values.itemsize * math.prod(values.shape[1:])
    byte_matrix = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width)
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = (
        byte_matrix[start : start + length]
        for start, length in zip(run_starts(lengths), lengths)
    )
    return pa.array([compress(run.T.tobytes()) for run in runs], pa.binary())


def _unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    width = np.dtype(dtype).itemsize
    decompress = zstandard.ZstdDecompressor().decompress
    runs = [
        np.frombuffer(decompress(run.as_buffer()), np.uint8).reshape(width, -1)
        for run in packed
    ]
    lengths = np.array([run.shape[1] for run in runs], np.int64)
    byte_matrix = np.empty((lengths.sum(), width), np.uint8)
    for start, run in zip(run_starts(lengths), runs):
        byte_matrix[start : start + run.shape[1]] = run.T
    return np.frombuffer(byte_matrix.ravel(), dtype), lengths


def _pack_keys(keys: np.ndarray, lengths: np.ndarray) -> pa.Array:
    deltas = np.diff(keys, prepend=np.uint64(0))
    starts = run_starts(lengths)
    deltas[starts] = keys[starts]
    return _pack(deltas, lengths)


def _unpack_keys(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = _unpack(packed, "u8")
    deltas[run_starts(lengths)[1:]] -= run_sums(deltas, lengths)[:-1]
    return np.cumsum(deltas), lengths
