"""Tokenization with a word-level cache, so each worker encodes each distinct word only once.

The supported tokenizers pre-tokenize on whitespace and between letters and punctuation before applying any merges.
Encoding the pieces between those boundaries gives the same ids as encoding the full text, and most are cache hits.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.functions.vectors import to_list_array
from tickloom.llm.common.chunks import WorkerSingleton, release_memory
from tickloom.llm.common.runs import to_binary, from_binary, run_starts

CHUNK_BYTES = 6 << 20
WIDE_ID = "<u4"

_MEMO_BYTES = 48 << 20
_WORDS_AT_ONCE = 256
_PROBE = (
    "It's  12,5 km.\n\n\tÉtÉ, e\u0301!? \u00a0 x\u3000\n y'll 世界 <|endoftext|> end.  "
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes texts by caching ``encode_words``, which returns flattened token ids and the token count per word."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[list[int], list[int]]],
        dtype: str,
    ) -> None:
        self._encode_words = encode_words
        self._dtype = dtype
        self._words = pa.array([], pa.binary())
        self._ids = to_list_array(np.zeros(0, dtype), np.zeros(0, int))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        words, text_ends = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        release_memory()
        cache_indices = self._remember(dict_encoded.dictionary)
        distinct_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = dict_encoded.dictionary, distinct_ids
        ids = distinct_ids.take(dict_encoded.indices)
        return np.asarray(ids.flatten()), np.diff(
            np.asarray(ids.offsets, np.int64)[text_ends], prepend=0
        )

    def check_against(self, encode_text: Callable[[str], list[int]]) -> None:
        """Raise ``ValueError`` if word-by-word and full-text encoding give different ids for a sample text."""
        if self.encode(pa.array([_PROBE]))[0].tolist() != encode_text(_PROBE):
            raise ValueError(
                "this tokenizer does not split texts at white space and between letters and punctuation"
            )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each input word."""
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[np.asarray(match_indices.drop_null())] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        words = distinct_words.take(misses)
        encoded = [self._ids]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            ids, lengths = self._encode_words(
                list(np.asarray(words.slice(start, _WORDS_AT_ONCE).cast(pa.string())))
            )
            encoded.append(to_list_array(np.array(ids, self._dtype), lengths))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(encoded)
        return cache_indices


class DocumentEncoder:
    """Wraps a ``tokenizers`` tokenizer file for use in Spark tasks. Executors do not need a copy of the file.

    No special tokens are added, and special-token strings in the input are encoded as plain text. ``end_id`` is
    appended to each document, so an empty or null text yields only that id. ``dtype`` is the narrowest type that
    fits all ids.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(tokenizer_json)
        self.end_id = end_id
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = "<u2" if self.id_count <= 1 << 16 else WIDE_ID
        _build_word_cache(tokenizer, self.dtype).check_against(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )
        self._memo = WorkerSingleton(
            spark,
            lambda json_str, dtype: _build_word_cache(_load(json_str), dtype),
            tokenizer_json,
            self.dtype,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per document, including ``end_id``."""
        ids, lengths = self._memo.get().encode(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_cache(tokenizer: Tokenizer, dtype: str) -> WordEncodingCache:
    def encode_words(words: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, int), minlength=len(words)
        )

    return WordEncodingCache(encode_words, dtype)


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BLANK = _byte_class(string.whitespace)
_LETTER = _byte_class(string.ascii_letters)
_STOP = _byte_class(".,;:!?")
# The last two UTF-8 bytes of each non-ASCII whitespace character; the highest such code point is U+3000.
_WIDE_BLANK_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of each whitespace run and where punctuation follows a letter.

    Return the words and the cumulative word count at the end of each text.
    """
    data, sizes = from_binary(texts)
    is_delimiter = np.frombuffer(
        data.tobytes().translate((_BLANK | _STOP).tobytes()), bool
    )
    positions = np.flatnonzero(is_delimiter[2:]) + 2
    prev_bytes = data[positions - 1]
    after_whitespace = _BLANK[prev_bytes]
    non_ascii = np.flatnonzero(prev_bytes > 127)
    after_whitespace[non_ascii] = np.isin(
        data[positions[non_ascii] - 2].astype(int) << 8 | prev_bytes[non_ascii],
        _WIDE_BLANK_ENDS,
    )

    is_word_start = np.zeros(len(data), bool)
    is_word_start[positions] = np.where(
        _BLANK[data[positions]], ~after_whitespace, _LETTER[prev_bytes]
    )
    is_word_start[run_starts(sizes)[sizes > 0]] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary(data, np.diff(starts, append=len(data))), np.searchsorted(
        starts, np.cumsum(sizes)
    )
