"""A GARCH(1,1) model of each symbol's hourly returns, with the long-run variance fixed at their mean square.

Symbols are fitted in parallel. Each fit uses one return per hour of history, regardless of trading activity.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, pandas_udf, size

from tickloom.operators.returns import build_return_vectors
from tickloom.operators.reuse import repartition_by_keys

_MAX_PERSISTENCE = 0.999
_INITIAL_GRID_STEP = 0.05
_REFINEMENTS = 2


def fit_garch_models(archive: DataFrame, min_returns: int = 24) -> DataFrame:
    """Return the fitted ``alpha``, ``beta``, log-likelihood and next-hour volatility for each non-constant symbol."""

    @pandas_udf("alpha double, beta double, log_likelihood double, next_vol double")
    def fit_garch(returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_grid_search, returns),
            columns=["alpha", "beta", "log_likelihood", "next_vol"],
        )

    mean_square = aggregate("returns", lit(0.0), lambda acc, x: acc + x * x) / size(
        "returns"
    )
    return (
        repartition_by_keys(
            build_return_vectors(archive, min_returns).where(mean_square > 1e-18),
            "symbol",
        )
        .select(
            "symbol",
            size("returns").cast("long").alias("return_count"),
            fit_garch("returns").alias("fit"),
        )
        .select("symbol", "return_count", "fit.*")
    )


def _grid_search(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Run a coarse-to-fine grid search over the whole feasible region, since the likelihood can be multimodal."""
    long_run_variance = np.mean(returns**2)
    squared_shocks = returns**2 / long_run_variance
    step = _INITIAL_GRID_STEP
    alphas = betas = np.arange(0, 1, step)
    for _ in range(1 + _REFINEMENTS):
        # Relative to the long-run variance, the conditional variance is 1 + alpha * excess; excess depends only on beta.
        excess = _decayed_sums(squared_shocks - 1, betas)
        i, j = np.nonzero(alphas[:, None] + betas <= _MAX_PERSISTENCE)
        variances = 1 + alphas[i, None] * excess[j]
        loss = (squared_shocks / variances[:, :-1] + np.log(variances[:, :-1])).sum(
            axis=1
        )
        best = loss.argmin()
        alpha, beta, step = alphas[i[best]], betas[j[best]], step / 4
        alphas, betas = (
            np.unique(np.clip(centre + step * np.arange(-4, 5), 0, 1))
            for centre in (alpha, beta)
        )
    log_likelihood = -0.5 * (loss[best] + len(returns) * np.log(long_run_variance))
    return alpha, beta, log_likelihood, np.sqrt(long_run_variance * variances[best, -1])


def _decayed_sums(values: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Return exponentially decayed prefix sums for each decay, with a leading 0. Each pass doubles the lookback."""
    sums = np.tile(np.append(0, values), (len(decays), 1))
    for lag in 2 ** np.arange(len(values).bit_length()):
        sums[:, lag:] += sums[:, :-lag] * decays[:, None] ** lag
    return sums
