"""Vectorised word splitting and 64-bit hashing for text columns, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.common.runs import from_binary, positions_in_run, run_sums

SPACE = ord(" ")
_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)
_WHITESPACE_LOWERCASE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else SPACE for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence extended by one word."""
    return mix64(prefix_hashes) + word_hashes


@dataclass(frozen=True)
class WordSpans:
    """Word offsets and sizes in a normalised byte buffer, with the word count per text. Null texts have no words."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, using only its first ``max_bytes`` bytes if given."""
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        hashes = self._limbs(self.starts, sizes)
        long_words = np.flatnonzero(sizes > _LIMB_BYTES)
        num_extra_limbs = (sizes[long_words] - 1) // _LIMB_BYTES
        word_indices = np.repeat(long_words, num_extra_limbs)
        offsets = (positions_in_run(num_extra_limbs) + 1) * _LIMB_BYTES
        limbs = self._limbs(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        hashes[long_words] += run_sums(
            mix64(limbs + offsets.view(np.uint64)), num_extra_limbs
        )
        return mix64(hashes + sizes.view(np.uint64))

    def _limbs(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self.data) - _LIMB_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return mix64(unaligned_view[starts] & _LIMB_MASKS.take(sizes, mode="clip"))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split texts on ASCII whitespace."""
    return _find_words(*_normalise_bytes(texts, _WHITESPACE_LOWERCASE_TABLE))


def split_on_non_letters(texts: pa.Array) -> WordSpans:
    """Normalise texts with :func:`letter_bytes` and split them into runs of letters."""
    return _find_words(*letter_bytes(texts))


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes with ASCII non-letters replaced by spaces, and the byte count per text."""
    return _normalise_bytes(pc.utf8_lower(texts), _LETTERS_ONLY_TABLE)


def _normalise_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and translate its bytes. Trailing padding allows 8-byte reads at any offset."""
    data, sizes = from_binary(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    )
    return (
        np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * _LIMB_BYTES, np.uint8
        ),
        sizes,
    )


def _find_words(data: np.ndarray, text_sizes: np.ndarray) -> WordSpans:
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, np.cumsum(text_sizes)), prepend=0),
    )
