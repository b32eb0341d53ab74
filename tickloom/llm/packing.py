"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a sequence.

Each document's tokens are feature-hashed into a short vector and projected onto the corpus's principal axes. The
Hilbert curve preserves locality: consecutive indices are adjacent cells in that space. Documents are range-sorted by
Hilbert index, concatenated and split at sequence boundaries, so only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.functions.vectors import to_list_array
from tickloom.llm.common.chunks import map_column, rebatch_by_bytes
from tickloom.llm.common.ordering import with_token_positions
from tickloom.llm.common.runs import (
    to_binary,
    run_length_encode,
    from_binary,
    run_ids,
    positions_in_run,
)
from tickloom.llm.common.scratch import materialize
from tickloom.llm.common.tokenizing import CHUNK_BYTES, WIDE_ID, DocumentEncoder
from tickloom.llm.common.words import mix64

_NUM_FEATURES = 32
_NUM_AXES = 4
_AXIS_BITS = 10
_TIEBREAK_BITS = 63 - _NUM_AXES * _AXIS_BITS
_PIECES_SCHEMA = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Return one row per piece (the part of a document within a single sequence), in sequence order.

    ``ids`` holds ``length`` token ids as little-endian unsigned 32-bit integers. The piece begins at ``start`` within
    the ``doc_tokens`` tokens of document ``doc_id``, and at ``offset`` within sequence ``sequence_id`` (zero-based).

    Each ``text`` is tokenized in full and followed by ``end_id``: a null or empty text yields only that id, and a long
    text spans several sequences. All rows are packed, including duplicates and rows with a null ``doc_id``. Documents
    in the same cell, such as duplicates, are ordered by a hash of ``doc_id`` so the sort can split skewed cells. The
    result is independent of the partitioning. Other columns are ignored, and empty input yields no pieces.
    """
    if sequence_tokens < 1:
        raise ValueError(
            f"a sequence must hold at least one token, got {sequence_tokens}"
        )
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)

    def encode_batch(texts: pa.Array) -> list:
        ids, lengths = encoder.encode(texts)
        vectors = _hashed_vectors(ids, lengths, encoder.id_count)
        return [
            lengths,
            to_binary(ids, lengths),
            to_binary(vectors.ravel(), np.full(len(texts), _NUM_FEATURES)),
        ]

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    output_schema = "n_tokens bigint, ids binary, vector binary"
    encoded_df = materialize(
        map_column(texts, "text", encode_batch, output_schema, CHUNK_BYTES),
        "encoded-documents",
    )
    sort_key = shiftleft(_hilbert_position(encoded_df), _TIEBREAK_BITS) + pmod(
        xxhash64("doc_id"), lit(1 << _TIEBREAK_BITS)
    )
    sorted_df = with_token_positions(
        encoded_df.withColumn("key", sort_key).drop("vector"), "key", "doc_id", "ids"
    )
    return _split_at_sequence_boundaries(sorted_df, encoder.dtype, sequence_tokens)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one unpadded row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, following Skilling, "Programming the Hilbert curve"."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _hashed_vectors(
    ids: np.ndarray, lengths: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Apply signed feature hashing to the square roots of each document's relative token frequencies (a unit vector)."""
    id_bits = vocab_size.bit_length()
    doc_token_pairs, counts = run_length_encode(
        np.sort(run_ids(lengths) << id_bits | ids)
    )
    doc_indices = doc_token_pairs >> id_bits
    token_ids = doc_token_pairs & (1 << id_bits) - 1
    signed_buckets = (
        mix64(np.arange(vocab_size, dtype=np.uint64)) % (2 * _NUM_FEATURES)
    ).astype(np.int64)
    flat_indices = doc_indices * 2 * _NUM_FEATURES + signed_buckets[token_ids]
    sums = np.bincount(
        flat_indices, np.sqrt(counts), len(lengths) * 2 * _NUM_FEATURES
    ).reshape(-1, 2, _NUM_FEATURES)
    return ((sums[:, 0] - sums[:, 1]) / np.sqrt(lengths)[:, None]).astype("<f2")


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return from_binary(vectors, "<f2")[0].reshape(-1, _NUM_FEATURES).astype(np.float64)


def _compute_principal_axes(encoded_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and the principal axes, scaled to unit variance, from one small moment matrix."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((_NUM_FEATURES + 1, _NUM_FEATURES + 1))
        for batch in batches:
            augmented = np.insert(_as_matrix(batch["vector"]), 0, 1, axis=1)
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"moments": to_list_array(moments, np.array([moments.size]))}
        )

    partial_sums = (
        encoded_df.select("vector")
        .mapInArrow(accumulate_moments, "moments array<double>")
        .select(posexplode("moments"))
    )
    sums = partial_sums.groupBy("pos").agg(F.sum("col").alias("sum")).toArrow()
    moments = np.zeros((_NUM_FEATURES + 1, _NUM_FEATURES + 1))
    moments.flat[np.asarray(sums["pos"])] = np.asarray(sums["sum"])
    # Round off floating-point noise that depends on the summation order.
    moments = np.round(moments / max(moments[0, 0], 1), 8)
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    return mean, (axes / np.sqrt(np.maximum(variances, 1e-6)))[:, : -_NUM_AXES - 1 : -1]


def _hilbert_position(encoded_df: DataFrame) -> Column:
    mean, axes = _compute_principal_axes(encoded_df)

    @arrow_udf("bigint")
    def compute_hilbert_index(vectors: pa.Array) -> pa.Array:
        # The scaled tanh approximates the normal CDF, so documents spread roughly evenly over each axis's cells.
        cdf_values = (1 + np.tanh(0.85 * (_as_matrix(vectors) - mean) @ axes)) / 2
        return pa.array(
            hilbert_keys(np.round(cdf_values * ((1 << _AXIS_BITS) - 1)), _AXIS_BITS)
        )

    return compute_hilbert_index("vector")


def _split_at_sequence_boundaries(
    sorted_df: DataFrame, dtype: str, sequence_tokens: int
) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "ids", CHUNK_BYTES):
            ids, doc_tokens = from_binary(chunk["ids"], dtype)
            doc_starts = np.asarray(chunk["position"])
            doc_ends = doc_starts + doc_tokens
            n_pieces = (
                (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
            )
            doc_indices = run_ids(n_pieces)
            sequence_ids = doc_starts[
                doc_indices
            ] // sequence_tokens + positions_in_run(n_pieces)
            piece_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * sequence_tokens
            )
            lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_tokens)
                - piece_starts
            )
            yield pa.record_batch(
                {
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % sequence_tokens,
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary(ids.astype(WIDE_ID), lengths),
                }
            )

    return sorted_df.mapInArrow(split_documents, _PIECES_SCHEMA)
