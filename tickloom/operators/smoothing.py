"""Exponentially weighted moving average (EWMA) price and volatility over each symbol's full history."""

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


def compute_ewma_volatility(archive: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA price and the EWMA volatility of log returns for each record."""
    if not 0 < decay < 1:
        raise ValueError(f"the decay must lie between 0 and 1, got {decay!r}")
    schema = f"{RECORD_KEY_SCHEMA}, smooth_price double, ewma_vol double"
    return build_symbol_series(filter_positive_records(archive), "avg_price").recur(
        EwmaRecurrence(decay), schema
    )


@dataclass(frozen=True)
class EwmaRecurrence:
    """An EWMA recurrence with state (price, smoothed price, variance). Uninitialized values are NaN.

    The recurrence is linear: a segment's final state is its zero-initialized result plus the decayed initial state.
    """

    decay: float

    def run(self, rows: pd.DataFrame, state: np.ndarray | None) -> pd.DataFrame:
        ewma, variance = self._paths(rows["avg_price"].to_numpy(), state).T
        return rows[RECORD_KEY].assign(smooth_price=ewma, ewma_vol=np.sqrt(variance))

    def summarize(self, rows: pd.DataFrame) -> np.ndarray:
        prices = rows["avg_price"].to_numpy()
        zero_state_result = self._paths(prices, (prices[0], 0, 0))[-1]
        cold_start_result = self._paths(prices, None)[-1]
        return np.array(
            [len(prices), prices[0], prices[-1], *zero_state_result, *cold_start_result]
        )

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        (
            row_count,
            first_price,
            last_price,
            local_ewma,
            local_variance,
            *cold_start_result,
        ) = summary
        if state is None:
            return np.array([last_price, *cold_start_result])
        first_variance = self._paths(np.array([first_price]), state)[0, 1]
        ewma = local_ewma + state[1] * self.decay**row_count
        return np.array(
            [
                last_price,
                ewma,
                local_variance + first_variance * self.decay ** (row_count - 1),
            ]
        )

    def _paths(
        self, prices: np.ndarray, state: np.ndarray | tuple | None
    ) -> np.ndarray:
        prev_price, *initial_values = (np.nan,) * 3 if state is None else state
        squared_returns = np.log(prices / np.append(prev_price, prices[:-1])) ** 2
        inputs = pd.DataFrame(
            np.vstack([initial_values, np.column_stack([prices, squared_returns])])
        )
        return inputs.ewm(alpha=1 - self.decay, adjust=False).mean().to_numpy()[1:]
