"""Byte-level BPE using a SentencePiece model generated from a token rank file.

Each byte maps to one character, so each token becomes a piece whose id is its rank. SentencePiece merges the adjacent
pair that forms the highest-scoring piece, leftmost first. Using the negated rank as the score and disabling
normalisation reproduces the merge order of ``tiktoken``.
"""

import base64
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from tickloom.llm.common.chunks import WorkerSingleton, map_column
from tickloom.llm.common.runs import to_binary, from_binary, run_sums
from tickloom.llm.common.tokenizing import CHUNK_BYTES, WIDE_ID, WordEncodingCache

# Pre-tokenizer pattern used by common byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Map bytes to U+0100 and above to avoid characters that SentencePiece treats specially.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_PIECE.items()}


class BytePairCodec:
    """Encodes and decodes whole documents using a ``.tiktoken`` file, without special tokens.

    Token ids are packed into binary values as little-endian uint32. Nulls are treated as empty. Each method returns one
    row per input row, including duplicates, and passes other columns through unless an output column replaces them.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        model = build_sentencepiece_model(read_ranks(ranks_path))
        driver_codec = _SentencePieceCodec(model, pattern)
        driver_codec.memo.check_against(
            lambda text: driver_codec.encode_words([text])[0]
        )
        self._codec = WorkerSingleton(spark, _SentencePieceCodec, model, pattern)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``text``, replacing it with ``n_tokens`` and ``ids``."""
        return map_column(
            documents, "text", self._encode, "n_tokens bigint, ids binary", CHUNK_BYTES
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids``, replacing it with the binary column ``decoded``. An out-of-vocabulary id fails the job."""
        return map_column(
            encoded,
            "ids",
            lambda ids: [self._codec.get().decode(ids)],
            "decoded binary",
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in one pass, replacing it with ``n_tokens``, ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> list:
            n_tokens, ids = self._encode(texts)
            return [n_tokens, ids, self._codec.get().decode(ids)]

        return map_column(
            documents,
            "text",
            encode_and_decode,
            "n_tokens bigint, ids binary, decoded binary",
            CHUNK_BYTES,
        )

    def _encode(self, texts: pa.Array) -> list:
        ids, lengths = self._codec.get().memo.encode(texts)
        return [lengths, to_binary(ids, lengths)]


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if (
        set(tokens) != set(range(len(tokens)))
        or sum(len(token) == 1 for token in tokens.values()) != 256
    ):
        raise ValueError(
            f"{path} must hold every single byte and number its tokens from 0 without gaps"
        )
    return [tokens[rank] for rank in range(len(tokens))]


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialised ``ModelProto``. Field numbers and enum values come from SentencePiece's protobuf schema."""
    pieces = [
        _encode_field(1, _token_to_piece(token).encode())
        + _encode_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unknown_piece = _encode_field(1, b"<unk>") + _encode_field(3, 2)
    bpe_type = _encode_field(3, 2)
    unknown_id = _encode_field(40, len(tokens))
    no_dummy_prefix = _encode_field(3, 0)
    keep_whitespace = _encode_field(4, 0)
    no_escapes = _encode_field(5, 0)
    normalizer_spec = (
        _encode_field(1, b"identity") + no_dummy_prefix + keep_whitespace + no_escapes
    )
    encoded_pieces = b"".join(
        _encode_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        encoded_pieces
        + _encode_field(2, bpe_type + unknown_id)
        + _encode_field(3, normalizer_spec)
    )


class _SentencePieceCodec:
    def __init__(self, model: bytes, pattern: str) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        # This regex engine's Unicode classes match tiktoken's; Python's ``regex`` treats more characters as letters.
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._id_of = {piece: token_id for token_id, piece in enumerate(pieces)}
        self._bytes_of = pa.array(
            [piece.translate(_PIECE_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )
        self.memo = WordEncodingCache(self.encode_words, WIDE_ID)

    def encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        word_splits = [self._splitter.pre_tokenize_str(word) for word in words]
        pre_tokens = [
            _token_to_piece(text.encode())
            for matches in word_splits
            for text, _ in matches
        ]
        merged_ids = self._processor.encode(pre_tokens, num_threads=1)
        # A pre-token already in the vocabulary is emitted as one token, even if no merge sequence produces it.
        id_lists = [
            [self._id_of[piece]] if piece in self._id_of else ids
            for piece, ids in zip(pre_tokens, merged_ids)
        ]
        lengths = run_sums(
            np.fromiter(map(len, id_lists), int),
            np.fromiter(map(len, word_splits), int),
        )
        return [token_id for ids in id_lists for token_id in ids], lengths

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, lengths = from_binary(encoded, WIDE_ID)
        data, token_sizes = from_binary(self._bytes_of.take(ids))
        return to_binary(data, run_sums(token_sizes, lengths))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
