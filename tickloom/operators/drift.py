"""Detect gradual price drift that accumulates into a large move without a spike in any single window."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.operators.cleaning import filter_positive_records
from tickloom.operators.indicators import (
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
    build_symbol_series,
)


def detect_drift(archive: DataFrame, limit: float = 0.05) -> DataFrame:
    """Run a two-sided CUSUM test that signals and resets when cumulative log returns reach ``limit`` up or down."""
    if not limit > 0:
        raise ValueError(f"the drift limit must be positive, got {limit!r}")
    schema = (
        f"{RECORD_KEY_SCHEMA}, direction string, drift double, records_since bigint"
    )
    return build_symbol_series(filter_positive_records(archive), "avg_price").recur(
        CusumRecurrence(limit), schema
    )


@dataclass(frozen=True)
class CusumRecurrence:
    """CUSUM recurrence whose state is (min log price, max log price, return count) since the last signal.

    The upward sum is the distance from the minimum and the downward sum the distance from the maximum. A signal
    resets the state, so a segment's incoming state only affects its first signal, which may move to a new high or low
    before the one the segment would raise on its own. The summary stores the final state for each such case.
    """

    limit: float

    _START = (np.inf, -np.inf, -1)

    def run(self, segment: pd.DataFrame, state: np.ndarray | None) -> pd.DataFrame:
        low, high, return_count = self._START if state is None else state
        signals = list(
            self._signals(np.log(segment["avg_price"].to_numpy()), 0, low, high)
        )
        indices = np.array([signal[0] for signal in signals], int)
        drift = np.array([signal[1] for signal in signals])
        return segment.iloc[indices][RECORD_KEY].assign(
            direction=np.where(drift > 0, "up", "down"),
            drift=np.abs(drift),
            records_since=np.diff(indices, prepend=-1 - int(return_count)),
        )

    def summarize(self, segment: pd.DataFrame) -> np.ndarray:
        """Summarize a segment as a flattened array of four-value rows, each ending in a state.

        The first row holds whether the segment signals on its own, and its final state if the incoming state triggers
        no earlier signal. Each other row holds a new high or low and the final state if the first signal occurs there.
        """
        log_prices = np.log(segment["avg_price"].to_numpy())
        last_signal_cache: dict[int, int] = {}

        def get_final_state(first_signal: int) -> list[float]:
            """Return the final state given the first signal. Signal chains merge quickly, so they are memoized."""
            chain = [first_signal]
            for idx, _ in self._signals(log_prices, first_signal, np.inf, -np.inf):
                chain.append(last_signal_cache.get(idx, idx))
                if idx in last_signal_cache:
                    break
            last_signal_cache.update(dict.fromkeys(chain, chain[-1]))
            tail = log_prices[chain[-1] :]
            return [tail.min(), tail.max(), len(tail) - 1]

        local_signal, _ = next(
            self._signals(log_prices, 0, np.inf, -np.inf), (None, None)
        )
        prefix = log_prices[:local_signal]
        extrema = np.stack(
            [np.minimum.accumulate(prefix), np.maximum.accumulate(prefix)]
        )
        extrema_indices = np.flatnonzero(np.diff(extrema, prepend=np.inf).any(axis=0))
        default_row = (
            [0, log_prices.min(), log_prices.max(), len(log_prices)]
            if local_signal is None
            else [1, *get_final_state(local_signal)]
        )
        return np.ravel(
            [
                default_row,
                *([log_prices[idx], *get_final_state(idx)] for idx in extrema_indices),
            ]
        )

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        low, high, return_count = self._START if state is None else state
        (has_local_signal, *local_state), *extrema = summary.reshape(-1, 4)
        for log_price, *final_state in extrema:
            if max(log_price - low, high - log_price) >= self.limit:
                return np.array(final_state)
        if has_local_signal:
            return np.array(local_state)
        return np.array(
            [
                min(low, local_state[0]),
                max(high, local_state[1]),
                return_count + local_state[2],
            ]
        )

    def _signals(
        self, log_prices: np.ndarray, start: int, low: float, high: float
    ) -> Iterator[tuple[int, float]]:
        """Yield the index and signed drift of each signal, scanning in exponentially growing chunks."""
        chunk_size = 64
        while start < len(log_prices):
            chunk = log_prices[start : start + chunk_size]
            lows = np.minimum(np.minimum.accumulate(chunk), low)
            highs = np.maximum(np.maximum.accumulate(chunk), high)
            up, down = chunk - lows, highs - chunk
            idx = int((np.maximum(up, down) >= self.limit).argmax())
            if max(up[idx], down[idx]) >= self.limit:
                yield start + idx, up[idx] if up[idx] >= self.limit else -down[idx]
                start = start + idx + 1
                low = chunk[idx]
                high = chunk[idx]
                chunk_size = 64
            else:
                start = start + chunk_size
                low = lows[-1]
                high = highs[-1]
                chunk_size = chunk_size * 2
