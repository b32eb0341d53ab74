"""Detect multivariate anomalies in the price change, range, volume and trade count of archived windows.

Features are standardized per symbol, so each window is compared with its own symbol's baseline. Their covariance is
estimated across all symbols, then re-estimated without outliers to prevent masking. The score is the Mahalanobis
distance: high volume on very few trades scores high even if neither value is unusual on its own.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from tickloom.models.saved import Saved
from tickloom.operators.cleaning import filter_positive_records
from tickloom.operators.indicators import build_symbol_series
from tickloom.operators.reuse import prepare_lookup_join, materialize
from tickloom.operators.series import previous

FEATURES = ["price_change", "price_range", "volume", "trades"]

# The 99% and 99.99% quantiles of the Mahalanobis distance for four jointly normal features.
_NORMAL_DISTANCE = 3.64
_REVIEW_DISTANCE = 4.85


@dataclass(frozen=True)
class AnomalyModel(Saved):
    """The means of the standardized features and a whitening matrix that decorrelates them with unit variance."""

    means: Sequence[float]
    whitening: Sequence[Sequence[float]]

    def distance(self) -> Column:
        """Return the Mahalanobis distance from the fitted mean for each row of :func:`standardize_windows`."""
        deviations = [
            col(f"{name}_z") - mean for name, mean in zip(FEATURES, self.means)
        ]
        whitened = [
            sum(deviation * weight for deviation, weight in zip(deviations, row))
            for row in self.whitening
        ]
        return sqrt(sum(component**2 for component in whitened))


def standardize_windows(archive: DataFrame) -> DataFrame:
    """Return each record's features as per-symbol z-scores in ``<feature>_z`` columns."""
    price = col("avg_price")
    features = {
        "price_change": log(price) - log("prev_avg_price"),
        "price_range": log1p(
            10000 * least(F.abs(col("max_price") - col("min_price")) / price, lit(1e6))
        ),
        "volume": log(greatest("total_volume", lit(1e-12))),
        "trades": log("trade_count"),
    }
    input_cols = ("avg_price", "min_price", "max_price", "total_volume", "trade_count")
    windows_df = materialize(
        build_symbol_series(filter_positive_records(archive), *input_cols)
        .fold(prev_avg_price=previous(price))
        .rows.select(
            "record_id",
            "symbol",
            "bucket_ms",
            *(features[name].alias(name) for name in FEATURES),
        )
    )
    stats_df = windows_df.groupBy("symbol").agg(
        *(avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(
            greatest(stddev_pop(name), lit(1e-6)).alias(f"{name}_spread")
            for name in FEATURES
        ),
    )
    z_scores = (
        coalesce(
            (col(name) - col(f"{name}_mean")) / col(f"{name}_spread"), lit(0.0)
        ).alias(f"{name}_z")
        for name in FEATURES
    )
    return windows_df.join(prepare_lookup_join(stats_df), "symbol").select(
        "record_id", "symbol", "bucket_ms", *z_scores
    )


def train(windows_df: DataFrame, num_refits: int = 2) -> AnomalyModel:
    """Fit on all windows, then refit ``num_refits`` times on the inliers of the previous fit."""
    columns = [col(f"{name}_z") for name in FEATURES]
    moments = [
        array(*map(avg, columns)),
        array(*(avg(x * y) for x in columns for y in columns)),
    ]
    identity = np.eye(len(FEATURES))
    model = AnomalyModel([0.0] * len(FEATURES), identity.tolist())
    inliers_df = windows_df
    for _ in range(1 + num_refits):
        means, second_moments = inliers_df.agg(*moments).first()
        if means[0] is None:
            break
        covariance = (
            np.reshape(second_moments, identity.shape)
            - np.outer(means, means)
            + 1e-3 * identity
        )
        model = AnomalyModel(
            means, np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
        )
        inliers_df = windows_df.filter(model.distance() <= _NORMAL_DISTANCE)
    return model


def score_windows(archive: DataFrame, location: str) -> DataFrame:
    """Fit and save the model, then add each record's anomaly score, most extreme feature and review flag."""
    windows_df = standardize_windows(archive)
    train(windows_df).save(archive.sparkSession, location)
    top_feature = greatest(
        *(struct(F.abs(f"{name}_z"), lit(name).alias("name")) for name in FEATURES)
    )
    return (
        windows_df.withColumn(
            "anomaly_score",
            AnomalyModel.load(archive.sparkSession, location).distance(),
        )
        .withColumn("leading_feature", top_feature["name"])
        .withColumn("is_anomaly", col("anomaly_score") > _REVIEW_DISTANCE)
    )
