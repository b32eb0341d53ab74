"""Static rANS entropy coding (Duda 2013) with interleaved states (Giesen 2014) for blocks of token ids.

Token ``i`` of a block is assigned to lane ``i mod n_lanes``. Each lane has a 64-bit state and all lanes emit 32-bit
words to a shared stream, so each step is vectorized across lanes. A block is split into four spans. A checkpoint stores
the states and the stream offset at the start of each span, so the spans can be decoded in parallel.
"""

import math
import zlib
from typing import NamedTuple

import numpy as np

from tickloom.llm.common.runs import run_ids, run_starts

_PRECISION = 20
_SLOTS = 1 << _PRECISION
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS
_SPANS = 4
_MAX_LANES = 1024
_IDS_PER_LANE = 2048


class CorruptBlockError(ValueError):
    """Raised when a block's stored bytes or decoded ids fail checksum validation."""


class Block(NamedTuple):
    """An encoded block with CRC-32 checksums of its stored bytes and of its ids as little-endian 32-bit integers."""

    n_tokens: int
    checkpoints: bytes
    stream: bytes
    stored_crc32: int
    ids_crc32: int


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``_SLOTS``, giving every observed id at least one slot."""
    frequencies = (counts > 0).astype(np.int64)
    remaining_slots = _SLOTS - frequencies.sum()
    if remaining_slots < 0:
        raise ValueError(f"at most {_SLOTS} different ids can be coded")
    if frequencies.any():
        frequencies += (counts / counts.sum() * remaining_slots).astype(np.int64)
        frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: list[int]) -> None:
        self._frequency = np.array(frequencies, np.uint64)
        self._first_slot = run_starts(self._frequency)
        self._id_of_slot = run_ids(np.array(frequencies, int)).astype("<u4")

    def encode(self, ids: np.ndarray) -> Block:
        n_lanes = min(_MAX_LANES, math.ceil(len(ids) / _IDS_PER_LANE))
        id_grid = np.pad(ids, (0, -len(ids) % (_SPANS * n_lanes)), mode="edge").reshape(
            _SPANS, -1, n_lanes
        )
        if not self._frequency[ids].all():
            raise ValueError("the block holds an id that the frequency table lacks")
        states = np.full(n_lanes, _MIN_STATE, np.uint64)
        checkpoints = np.zeros((_SPANS, n_lanes + 1), "<u8")
        emitted_words = []
        for span in reversed(range(_SPANS)):
            for step_ids in id_grid[span, ::-1].astype(np.intp):
                frequency = self._frequency[step_ids]
                renorm_lanes = np.flatnonzero(states >> (64 - _PRECISION) >= frequency)
                emitted_words.append(states[renorm_lanes])
                states[renorm_lanes] = emitted_words[-1] >> _WORD_BITS
                quotient, remainder = np.divmod(states, frequency)
                states = (
                    (quotient << _PRECISION) + remainder + self._first_slot[step_ids]
                )
            checkpoints[span, 0], checkpoints[span, 1:] = (
                sum(map(len, emitted_words)),
                states,
            )
        stream = np.concatenate(emitted_words[::-1]).astype("<u4")
        checkpoints[:, 0] = len(stream) - checkpoints[:, 0]
        stored_crc32 = zlib.crc32(stream, zlib.crc32(checkpoints))
        return Block(
            len(ids),
            checkpoints.tobytes(),
            stream.tobytes(),
            stored_crc32,
            zlib.crc32(ids.astype("<u4")),
        )

    def decode(self, block: Block) -> np.ndarray:
        if (
            zlib.crc32(block.stream, zlib.crc32(block.checkpoints))
            != block.stored_crc32
        ):
            raise CorruptBlockError(
                "the stored bytes of a block do not match their checksum"
            )
        checkpoints = np.frombuffer(block.checkpoints, "<u8").reshape(_SPANS, -1)
        stream = np.frombuffer(block.stream + bytes(4), "<u4")
        cursors = checkpoints[:, 0].astype(np.int64)
        states = checkpoints[:, 1:].flatten()
        n_lanes = len(states) // _SPANS
        id_grid = np.empty(
            (math.ceil(block.n_tokens / len(states)), len(states)), "<u4"
        )
        for step_ids in id_grid:
            slots = states & (_SLOTS - 1)
            step_ids[:] = self._id_of_slot[slots.view(np.int64)]
            states = (
                self._frequency.take(step_ids) * (states >> _PRECISION)
                + slots
                - self._first_slot.take(step_ids)
            )
            renorm_lanes = np.flatnonzero(states < _MIN_STATE)
            words_per_span = np.bincount(renorm_lanes // n_lanes, minlength=_SPANS)
            read_offsets = np.repeat(
                cursors - run_starts(words_per_span), words_per_span
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | stream.take(
                read_offsets, mode="clip"
            )
            cursors += words_per_span
        ids = (
            id_grid.reshape(-1, _SPANS, n_lanes)
            .transpose(1, 0, 2)
            .ravel()[: block.n_tokens]
        )
        if zlib.crc32(ids) != block.ids_crc32:
            raise CorruptBlockError(
                "a block decodes to other ids than were written; is the frequency table its own?"
            )
        return ids
