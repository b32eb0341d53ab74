"""Read and write a corpus as entropy-coded token id files, sorted by ascending ``doc_id``.

A location contains ``manifest.json``, which holds the corpus-wide frequency table, and a Parquet directory ``blocks``.
Each row is an independently decodable :class:`~tickloom.llm.rans.Block` of whole documents, with its corpus offset and
its documents' ids and lengths. The manifest is written last as a commit marker: without it the output is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.llm.common.chunks import map_column, rebatch_by_bytes
from tickloom.llm.common.ordering import with_token_positions
from tickloom.llm.common.runs import to_binary, from_binary, run_starts
from tickloom.llm.common.scratch import ScratchDir, write_table
from tickloom.llm.common.tokenizing import CHUNK_BYTES, DocumentEncoder
from tickloom.llm.rans import Block, RansCoder, normalize_frequencies
from tickloom.sources.folders import Folder

_MANIFEST = "manifest.json"
_FORMAT = "interleaved-rans-1"
_BLOCK_SCHEMA = (
    "start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "n_tokens bigint, checkpoints binary, stream binary, stored_crc32 bigint, ids_crc32 bigint"
)


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the token ids to an unused location.

    A null or empty text yields only ``end_id``. A block is flushed after the document that brings it to
    ``block_tokens``, so a very long text produces an oversized block. No rows are dropped: null ``doc_id`` values sort
    first, and duplicates are ordered by their token ids. Other columns are ignored, and empty input produces files
    with no blocks.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def tokenize(texts: pa.Array) -> list:
        token_ids, lengths = encoder.encode(texts)
        return [lengths, to_binary(token_ids, lengths)]

    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    with ScratchDir(spark) as scratch:
        tokenized_df = scratch.store(
            map_column(
                texts_df, "text", tokenize, "n_tokens bigint, ids binary", CHUNK_BYTES
            )
        )
        counts = _count_token_ids(tokenized_df, encoder.dtype, encoder.id_count)
        frequencies = normalize_frequencies(counts).tolist()
        keyed_df = tokenized_df.withColumn("key", coalesce("doc_id", lit(-(2**63))))
        blocks_df = _encode_blocks(
            with_token_positions(keyed_df, "key", "doc_id", "ids"),
            encoder.dtype,
            frequencies,
            block_tokens,
        )
        write_table(blocks_df, f"{location}/blocks")
    manifest = {
        "format": _FORMAT,
        "end_id": end_id,
        "n_tokens": int(counts.sum()),
        "frequencies": frequencies,
    }
    Folder(spark, location).write_note(_MANIFEST, manifest)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Decode all blocks in parallel and return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers. A
    checksum mismatch in any block fails the job.
    """
    manifest = Folder(spark, location).read_note(_MANIFEST)
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{location} is in the unknown format {manifest['format']!r}")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(manifest["frequencies"])
        for batch in batches:
            for row in batch.to_struct_array():
                token_ids = coder.decode(
                    Block(*(row[field].as_py() for field in Block._fields))
                )
                lengths = np.asarray(row["doc_tokens"].values)
                offsets = row["start"].as_py() + run_starts(lengths)
                columns = [
                    row["doc_ids"].values,
                    offsets,
                    lengths,
                    to_binary(token_ids, lengths),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{location}/blocks")
    return blocks_df.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _count_token_ids(
    tokenized_df: DataFrame, dtype: str, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. At most ``vocab_size`` rows are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in rebatch_by_bytes(batches, "ids", CHUNK_BYTES):
            counts += np.bincount(
                from_binary(chunk["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[np.asarray(totals["id"])] = totals["count"]
    return counts


def _encode_blocks(
    sorted_df: DataFrame, dtype: str, frequencies: list[int], block_tokens: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for chunk in rebatch_by_bytes(
            batches, "ids", block_tokens * np.dtype(dtype).itemsize
        ):
            block = coder.encode(from_binary(chunk["ids"], dtype)[0])
            metadata = {
                "start": chunk["position"][:1],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "doc_tokens": pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk["n_tokens"]
                ),
            }
            yield pa.record_batch(
                metadata | {field: [value] for field, value in block._asdict().items()}
            )

    return sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA)
