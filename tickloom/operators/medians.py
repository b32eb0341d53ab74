"""Exact median prices for groups of any size.

Spark's ``median`` buffers every distinct value of a group in a single task's memory. This module ranks each group as
a :class:`~tickloom.operators.series.Series`, which reduces the median to a sum over its rows. When only the median
is needed, a histogram first narrows down the prices to rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log, shiftright

from tickloom.operators.reuse import prepare_lookup_join, materialize
from tickloom.operators.series import Series, running_count, running_sum, series_sum

# Bins are about 0.05% wide. A day's prices span a few hundred bins; all positive doubles span under three million.
_BINS_PER_LOG_UNIT = 2048


def with_median_price(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's ``median_price`` and trade count (``group_trades``) to each trade."""
    ranked = Series.of(trades, keys, ["price", "record_id"]).fold(
        top_rank=running_count(), group_trades=series_sum(lit(1))
    )
    return ranked.fold(median_price=series_sum(_median_contribution(lit(1)))).rows.drop(
        "top_rank"
    )


def build_price_histogram(
    trades: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count trades and compute any extra aggregates per group and log-scale price ``bin``. Prices must be positive."""
    return materialize(
        trades.groupBy(*keys, _price_bin()).agg(count("*").alias("trades"), *extra_aggs)
    )


def compute_median_prices(
    trades: DataFrame, keys: Sequence[str], histogram: DataFrame
) -> DataFrame:
    """Compute ``median_price`` per group, shuffling only the prices in the histogram's median bins."""
    window = Window.partitionBy(*keys)
    bin_keys = [*keys, "bin"]
    ranks = {
        "top_rank": F.sum("trades").over(window.orderBy("bin")),
        "group_trades": F.sum("trades").over(window),
    }
    median_bins = (
        histogram.withColumns(ranks)
        .filter(_count_median_ranks(col("trades")) > 0)
        .select(
            *bin_keys,
            "group_trades",
            (col("top_rank") - col("trades")).alias("below_bin")
        )
    )
    price_counts = materialize(
        trades.select(*keys, "price", _price_bin())
        .join(prepare_lookup_join(median_bins), bin_keys)
        .groupBy(*median_bins.columns, "price")
        .agg(count("*").alias("trades"))
    )
    return (
        Series.of(price_counts, bin_keys, ["price"])
        .fold(within_bin=running_sum("trades"))
        .rows.withColumn("top_rank", col("below_bin") + col("within_bin"))
        .groupBy(*keys)
        .agg(F.sum(_median_contribution(col("trades"))).alias("median_price"))
    )


def _price_bin() -> Column:
    return floor(log("price") * _BINS_PER_LOG_UNIT).alias("bin")


def _count_median_ranks(trade_count: Column) -> Column:
    """Count how many of the group's two middle ranks fall within the ``trade_count`` ranks ending at ``top_rank``."""
    top_rank = col("top_rank")
    group_size = col("group_trades")
    median_ranks = (shiftright(group_size + 1, 1), shiftright(group_size, 1) + 1)
    return sum(
        rank.between(top_rank - trade_count + 1, top_rank).cast("int")
        for rank in median_ranks
    )


def _median_contribution(trade_count: Column) -> Column:
    return col("price") / 2 * _count_median_ranks(trade_count)
