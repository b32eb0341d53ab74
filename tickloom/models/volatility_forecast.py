"""Forecast each symbol's daily volatility from its history.

A single linear model for all symbols uses previous-day, trailing-week and full-history features, following Corsi's
heterogeneous autoregressive (HAR) model (2009). Volatility is the log of the daily coefficient of variation.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lit,
    log,
    sqrt,
    stddev_samp,
    when,
)

from tickloom.functions.clock import millis_to_utc_date
from tickloom.models.saved import Evaluation, LinearModel
from tickloom.operators.cleaning import deduplicate_records, filter_positive_records
from tickloom.operators.reuse import materialize

FEATURES = ["previous_log_vol", "week_log_vol", "past_log_vol"]

# Regularization strength: the equal-weight prior counts for roughly this many days of training data.
_PRIOR_DAYS = 10.0


def daily_features(archive: DataFrame, min_records: int = 5) -> DataFrame:
    """Compute ``log_vol`` and lagged features per symbol and day, skipping days with too few records or flat prices."""
    variation_coeff = stddev_samp("avg_price") / avg("avg_price")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_day")
    return (
        deduplicate_records(filter_positive_records(archive), "avg_price")
        .groupBy("symbol", millis_to_utc_date("bucket_ms").alias("trade_day"))
        .agg(
            when(
                (count("*") >= min_records) & (variation_coeff > 1e-6),
                log(variation_coeff),
            ).alias("log_vol")
        )
        .filter(col("log_vol").isNotNull())
        .select(
            "*",
            lag("log_vol").over(symbol_window).alias("previous_log_vol"),
            avg("log_vol")
            .over(symbol_window.rowsBetween(-7, -1))
            .alias("week_log_vol"),
            avg("log_vol")
            .over(symbol_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("past_log_vol"),
        )
        .filter(col("previous_log_vol").isNotNull())
    )


def train(features_df: DataFrame) -> LinearModel:
    """Fit a ridge regression that shrinks towards equal feature weights, more strongly for smaller training sets."""
    terms = [lit(1.0), *map(col, FEATURES)]
    sums = features_df.agg(
        *(F.sum(x * y) for x in terms for y in [*terms, col("log_vol")])
    ).first()
    moments = np.reshape([total or 0.0 for total in sums], (len(terms), -1))
    prior = np.array([0.0] + [1 / len(FEATURES)] * len(FEATURES))
    coeffs = np.linalg.solve(
        moments[:, :-1] + _PRIOR_DAYS * np.eye(len(terms)),
        moments[:, -1] + _PRIOR_DAYS * prior,
    )
    intercept, *weights = coeffs.tolist()
    return LinearModel(intercept, dict(zip(FEATURES, weights)))


def backtest(archive: DataFrame, model_path: str, first_test_day: date) -> DataFrame:
    """Train on the days before ``first_test_day``, save the model, and reload it to forecast the remaining days."""
    spark = archive.sparkSession
    features_df = materialize(daily_features(archive))
    is_test = col("trade_day") >= first_test_day
    train(features_df.filter(~is_test)).save(spark, model_path)
    forecast = LinearModel.load(spark, model_path).score().alias("forecast_log_vol")
    forecasts = features_df.filter(is_test).select(
        "symbol", "trade_day", "log_vol", "previous_log_vol", forecast
    )
    rmse_exprs = (
        sqrt(avg((col(f"{name}_log_vol") - col("log_vol")) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "previous")
    )
    Evaluation(
        forecasts.agg(count("*").alias("days"), *rmse_exprs).first().asDict()
    ).report(spark, model_path)
    return forecasts
