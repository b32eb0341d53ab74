"""Cluster symbols by activity and volatility, so that similar symbols can share alert settings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tickloom.models.saved import Saved
from tickloom.operators.cleaning import deduplicate_records, filter_positive_records
from tickloom.operators.reuse import materialize

FEATURES = ["activity", "range_level", "spread_level"]

_MAX_INITIALIZATIONS = 8
# Maximum acceptable ratio of within-cluster variance to total variance.
_GOOD_FIT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Segmentation(Saved):
    """Feature scaling parameters and the cluster centroids in the standardized space.

    ``converged`` is false if no initialization fitted well without empty clusters; the best run's centroids are used.
    """

    offsets: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]
    converged: bool = True

    def standardized(self) -> list[Column]:
        return [
            (F.col(name) - offset) * scale
            for name, offset, scale in zip(FEATURES, self.offsets, self.scales)
        ]

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``segment`` to rows of :func:`build_symbol_features`, including unseen symbols."""
        scaled_cols = self.standardized()
        distances = (
            struct(
                sum((col - mean) ** 2 for col, mean in zip(scaled_cols, centroid)),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(self.centres)
        )
        return features_df.withColumn(
            "segment", array_min(array(*distances))["segment"]
        )


def build_symbol_features(archive: DataFrame, min_records: int = 20) -> DataFrame:
    """Return log-scaled features per symbol: trades per window, intra-window price range and price dispersion."""
    price = F.col("avg_price")
    return (
        deduplicate_records(
            filter_positive_records(archive),
            "avg_price",
            "min_price",
            "max_price",
            "trade_count",
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("records"),
            log(avg("trade_count")).alias("activity"),
            log1p(
                10000 * avg(F.abs(F.col("max_price") - F.col("min_price")) / price)
            ).alias("range_level"),
            log1p(100 * stddev_pop(price) / avg(price)).alias("spread_level"),
        )
        .filter(F.col("records") >= min_records)
        .drop("records")
    )


def train(features_df: DataFrame, num_segments: int = 4) -> Segmentation:
    """Run k-means until assignments stop changing, retrying with a new seed on an empty cluster or a poor fit."""
    stddevs = (when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    num_symbols, num_distinct_points, means, stddevs = features_df.agg(
        count("*"),
        count_distinct(*FEATURES),
        array(*map(avg, FEATURES)),
        array(*stddevs),
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    base_model = Segmentation(
        [mean or 0.0 for mean in means], scales, [[0.0] * len(FEATURES)]
    )
    num_clusters = min(num_segments, num_distinct_points)
    if num_clusters < 2:
        return base_model
    scaled_df = features_df.select(
        array_to_vector(array(*base_model.standardized())).alias("features")
    )
    total_variance = num_symbols * sum(map(bool, scales))
    attempts = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=1000).fit(scaled_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append(
            (
                num_empty,
                model.summary.trainingCost,
                sorted(centroid.tolist() for centroid in model.clusterCenters()),
            )
        )
        if (
            not num_empty
            and model.summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_variance
        ):
            return replace(base_model, centres=attempts[-1][-1])
    return replace(base_model, centres=min(attempts)[-1], converged=False)


def segment_symbols(
    archive: DataFrame, location: str, num_segments: int = 4
) -> DataFrame:
    """Cluster the symbols, save the :class:`Segmentation`, and label segments from least (0) to most active."""
    features_df = materialize(build_symbol_features(archive))
    train(features_df, num_segments).save(archive.sparkSession, location)
    return Segmentation.load(archive.sparkSession, location).assign(features_df)
