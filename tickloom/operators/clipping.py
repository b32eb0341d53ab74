"""Outlier-resistant hourly mean prices using iterative sigma clipping."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sqrt,
)

from tickloom.functions.clock import HOUR, floor_to_multiple
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.operators.reuse import fits_broadcast, materialize
from tickloom.operators.series import Series

# Tolerance relative to the mean, so that rounding error never causes identical prices to be clipped.
_CLIP_TOLERANCE = 1e-9
_CLIP_COLUMNS = ["trade_count", "kept_count", "rounds", "clipped_mean"]


def compute_sigma_clipped_means(trades: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each symbol's hourly mean price, iteratively removing outliers beyond ``sigmas`` standard deviations.

    Typical groups are clipped within a single task. Groups too large for one task use iterative aggregation.
    """
    if not sigmas >= 1:
        raise ValueError(
            f"clipping at under one standard deviation could remove every price, got {sigmas!r}"
        )
    keys = ["hour_ms", "symbol"]
    series = Series.of(
        filter_valid_trades(trades).withColumn(
            "hour_ms", floor_to_multiple("trade_ms", HOUR)
        ),
        keys,
        ["record_id"],
    )

    @arrow_udf("trade_count bigint, kept_count bigint, rounds int, clipped_mean double")
    def clip(prices: pa.Array) -> pa.Array:
        return _clip_lists(prices, sigmas)

    results = [
        series.short_rows.groupBy(keys)
        .agg(clip(collect_list("price")).alias("clip"))
        .select(*keys, "clip.*")
    ]
    if series.is_cut:
        results += _clip_large_groups(series.long_rows, keys, sigmas)
    return reduce(
        DataFrame.union,
        (df.select("symbol", "hour_ms", *_CLIP_COLUMNS) for df in results),
    )


def _clip_lists(price_lists: pa.ListArray, sigmas: float) -> pa.StructArray:
    """Apply vectorized sigma clipping to a batch of price lists. A list converges once an iteration removes nothing."""
    counts = price_lists.value_lengths().to_numpy().astype(np.int64)
    prices = price_lists.flatten().to_numpy()
    group_ids = np.repeat(np.arange(len(counts)), counts)
    inlier_counts = counts.copy()
    iterations = np.zeros(len(counts), np.int32)
    mean = np.zeros(len(counts))
    is_active = np.ones(len(counts), bool)
    while len(prices):
        mean[is_active] = (np.bincount(group_ids, prices, len(counts)) / inlier_counts)[
            is_active
        ]
        distance = np.abs(prices - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, distance**2, len(counts))
            / np.maximum(inlier_counts - 1, 1)
        )
        is_outlier = (
            distance > (sigmas * stddev + _CLIP_TOLERANCE * np.abs(mean))[group_ids]
        )
        outlier_counts = np.bincount(group_ids[is_outlier], minlength=len(counts))
        is_active = outlier_counts > 0
        inlier_counts -= outlier_counts
        iterations += is_active
        keep_mask = is_active[group_ids] & ~is_outlier
        prices = prices[keep_mask]
        group_ids = group_ids[keep_mask]
    return pa.StructArray.from_arrays(
        [counts, inlier_counts, iterations, mean], _CLIP_COLUMNS
    )


def _clip_large_groups(
    df: DataFrame, keys: list[str], sigmas: float
) -> list[DataFrame]:
    """Sigma-clip large groups using per-price counts, returning one DataFrame of converged groups per iteration.

    A group's remaining prices always form an interval, so the state between iterations is one row per group. That
    state is broadcast if the measured number of groups is small enough.
    """
    price_counts = materialize(df.groupBy(*keys, "price").count())
    maybe_broadcast = (
        broadcast if fits_broadcast(price_counts.dropDuplicates(keys)) else lambda x: x
    )
    price = col("price")
    mean = col("clipped_mean")
    threshold = col("reach")
    has_outliers = greatest(mean - col("low"), col("high") - mean) > threshold
    remaining = price_counts.withColumn("trade_count", lit(None).cast("long"))
    converged = []
    while True:
        means = remaining.groupBy(keys).agg(
            (F.sum(price * col("count")) / F.sum("count")).alias("clipped_mean")
        )
        variance = F.sum((price - mean) ** 2 * col("count")) / greatest(
            F.sum("count") - 1, lit(1)
        )
        group_stats = materialize(
            remaining.join(maybe_broadcast(means), keys)
            .groupBy(*keys, mean)
            .agg(
                coalesce(F.max("trade_count"), F.sum("count")).alias("trade_count"),
                F.sum("count").alias("kept_count"),
                F.min(price).alias("low"),
                F.max(price).alias("high"),
                (sigmas * sqrt(variance) + _CLIP_TOLERANCE * F.abs(mean)).alias(
                    "reach"
                ),
            )
        )
        converged.append(
            group_stats.filter(~has_outliers).withColumn("rounds", lit(len(converged)))
        )
        unconverged = group_stats.filter(has_outliers)
        if unconverged.isEmpty():
            return converged
        remaining = (
            price_counts.join(maybe_broadcast(unconverged), keys)
            .filter(
                price.between(col("low"), col("high"))
                & (F.abs(price - mean) <= threshold)
            )
            .select(*price_counts.columns, "trade_count")
        )
