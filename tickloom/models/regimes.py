"""Calm and turbulent regimes: a two-state hidden Markov model of hourly returns, shared by all symbols.

Returns are scaled by their symbol's root mean square, so regimes are relative to each symbol's own volatility. The
model is fitted by expectation maximization: tasks compute state posteriors for their sequences, Spark sums the
sufficient statistics, and the driver updates the parameters from those totals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, greatest, lit, sqrt, transform, when

from tickloom.functions.batches import split_batches
from tickloom.functions.vectors import list_lengths, flatten_lists
from tickloom.models.saved import Saved
from tickloom.operators.returns import build_return_vectors
from tickloom.operators.reuse import materialize

# Sequences are batched up to this many returns. A sequence is never split; the time range bounds its length.
_MAX_RETURNS_PER_BATCH = 1 << 19
_MIN_VARIANCE = 1e-3
_STATISTIC_SIZES = {"fit": 1, "starts": 2, "moves": 4, "hours": 2, "squares": 2}


@dataclass(frozen=True)
class RegimeModel(Saved):
    """State 0 is calm and state 1 is turbulent. ``transitions[i][j]`` is the transition probability from i to j.

    ``converged`` is false if training reached the iteration limit or had no returns to fit.
    """

    start: Sequence[float] = (0.8, 0.2)
    transitions: Sequence[Sequence[float]] = ((0.95, 0.05), (0.2, 0.8))
    variances: Sequence[float] = (0.4, 3.4)
    converged: bool = False

    @classmethod
    def from_counts(
        cls,
        start_counts: np.ndarray,
        transition_counts: np.ndarray,
        state_counts: np.ndarray,
        sum_squares: np.ndarray,
    ) -> Self:
        """Estimate the parameters from expected counts (M-step). Add-one smoothing keeps all probabilities positive."""
        variances = np.maximum(sum_squares / (state_counts + 1e-12), _MIN_VARIANCE)
        order = np.argsort(variances)
        start_counts = start_counts[order] + 1
        transition_counts = transition_counts[np.ix_(order, order)] + 1
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        return cls(
            (start_counts / start_counts.sum()).tolist(),
            transitions.tolist(),
            variances[order].tolist(),
        )

    def weigh(self, sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each observation's posterior probability of turbulence and the sufficient statistics (E-step).

        Uses the forward-backward algorithm, vectorized across sequences.
        """
        lengths = list_lengths(sequences)
        transitions = np.array(self.transitions)
        variances = np.array(self.variances)
        is_observed = np.arange(lengths.max()) < lengths[:, None]
        squared_returns = np.zeros(is_observed.shape)
        squared_returns[is_observed] = flatten_lists(sequences) ** 2
        log_density = (
            -0.5
            * (squared_returns[..., None] / variances + np.log(variances))
            * is_observed[..., None]
        ).swapaxes(0, 1)
        max_log_density = log_density.max(axis=2, keepdims=True)
        emissions = np.exp(log_density - max_log_density)

        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scale = np.empty_like(max_log_density)
        prior = np.array(self.start)
        for hour in range(len(emissions)):
            joint = prior * emissions[hour]
            scale[hour] = joint.sum(axis=1, keepdims=True)
            forward[hour] = joint / scale[hour]
            prior = forward[hour] @ transitions
        emissions /= scale
        for hour in range(len(emissions) - 1, 0, -1):
            backward[hour - 1] = (emissions[hour] * backward[hour]) @ transitions.T

        posteriors = (forward * backward).swapaxes(0, 1)
        weighted_backward = (emissions * backward * is_observed.T[..., None])[1:]
        transition_counts = (
            forward[:-1].reshape(-1, 2).T
            @ weighted_backward.reshape(-1, 2)
            * transitions
        )
        weights = posteriors[is_observed]
        log_likelihood = (np.log(scale) + max_log_density).sum()
        stats = [
            [log_likelihood],
            posteriors[:, 0].sum(axis=0),
            transition_counts.ravel(),
            weights.sum(axis=0),
            squared_returns[is_observed] @ weights,
        ]
        return weights[:, 1], np.concatenate(stats)


def build_scaled_return_series(archive: DataFrame) -> DataFrame:
    """Return each symbol's hourly returns in time order, divided by their root mean square."""
    mean_square = aggregate("returns", lit(0.0), lambda acc, x: acc + x * x) / F.size(
        "returns"
    )
    scaled_returns = transform("returns", lambda x: x / greatest("scale", lit(1e-9)))
    return (
        build_return_vectors(archive, min_returns=1)
        .withColumn("scale", sqrt(mean_square))
        .select("symbol", "scale", "hours", scaled_returns.alias("returns"))
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batches(
            [batch],
            max(
                1,
                _MAX_RETURNS_PER_BATCH // list_lengths(batch["returns"]).max(initial=1),
            ),
        )


def train(
    series_df: DataFrame, tolerance: float = 1e-4, max_iterations: int = 50
) -> RegimeModel:
    """Run EM until the log-likelihood gain per return is below ``tolerance``. Constant-price symbols are excluded."""
    train_df = series_df.filter(col("scale") > 1e-9).select("returns")
    stat_cols = [
        f"{name}_{index}"
        for name, size in _STATISTIC_SIZES.items()
        for index in range(size)
    ]
    model, prev_log_likelihood = RegimeModel(), -np.inf

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield pa.record_batch(
                list(model.weigh(batch["returns"])[1][:, None]), stat_cols
            )

    for _ in range(max_iterations):
        totals = (
            train_df.mapInArrow(
                compute_statistics, ", ".join(f"{name} double" for name in stat_cols)
            )
            .groupBy()
            .sum()
            .first()
        )
        if totals[0] is None:
            break
        (
            (log_likelihood,),
            start_counts,
            transition_counts,
            state_counts,
            sum_squares,
        ) = np.split(np.array(totals), np.cumsum(list(_STATISTIC_SIZES.values()))[:-1])
        model = RegimeModel.from_counts(
            start_counts, transition_counts.reshape(2, 2), state_counts, sum_squares
        )
        if log_likelihood - prev_log_likelihood < tolerance * state_counts.sum():
            return replace(model, converged=True)
        prev_log_likelihood = log_likelihood
    return model


def label_regimes(archive: DataFrame, location: str) -> DataFrame:
    """Fit and save the model, then label every hour in which a symbol has a return.

    Labels use both past and future observations, so they are retrospective and must not be used as forecasts. Each row
    also includes its regime's typical hourly volatility and the probability that the regime persists for the next hour.
    """
    series_df = materialize(build_scaled_return_series(archive))
    train(series_df).save(archive.sparkSession, location)
    model = RegimeModel.load(archive.sparkSession, location)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            symbol_rows = batch.select(["symbol", "scale"]).take(
                np.repeat(np.arange(len(batch)), list_lengths(batch["hours"]))
            )
            hourly_cols = {
                "hour_ms": flatten_lists(batch["hours"]),
                "scaled": flatten_lists(batch["returns"]),
                "turbulent_chance": model.weigh(batch["returns"])[0].clip(0, 1),
            }
            yield pa.record_batch(
                {
                    "symbol": symbol_rows["symbol"],
                    "scale": symbol_rows["scale"],
                    **hourly_cols,
                }
            )

    def select_by_regime(calm_value: object, turbulent_value: object) -> Column:
        return when(col("turbulent_chance") > 0.5, turbulent_value).otherwise(
            calm_value
        )

    return series_df.mapInArrow(
        score_partition,
        "symbol string, scale double, hour_ms bigint, scaled double, turbulent_chance double",
    ).select(
        "symbol",
        "hour_ms",
        (col("scaled") * col("scale")).alias("log_return"),
        "turbulent_chance",
        select_by_regime("calm", "turbulent").alias("regime"),
        (sqrt(select_by_regime(*model.variances)) * col("scale")).alias("regime_vol"),
        select_by_regime(model.transitions[0][0], model.transitions[1][1]).alias(
            "stay_chance"
        ),
    )
