"""Daily statistics computed from individual trades, because window averages lose the required detail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.clock import DAY, MINUTE, floor_to_multiple
from tickloom.operators.cleaning import filter_positive_trades, with_trade_day
from tickloom.operators.medians import compute_median_prices, build_price_histogram

_SYMBOL_DAY_KEY = ["symbol", "trade_day"]
_TWAP_BLOCK_MS = 10 * MINUTE


def compute_daily_statistics(trades: DataFrame) -> DataFrame:
    """Compute min, max, mean and exact median price, volatility, VWAP and TWAP per symbol and UTC day.

    Trades are pre-aggregated into a histogram for the distribution and into one row per millisecond for the TWAP.
    """
    dated_trades = with_trade_day(filter_positive_trades(trades))
    price = col("price")
    histogram = build_price_histogram(
        dated_trades,
        _SYMBOL_DAY_KEY,
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        avg(price).alias("mean"),
        var_pop(price).alias("variance"),
        F.sum("volume").alias("volume"),
        F.sum(price * col("volume")).alias("turnover"),
    )
    price_columns = ["min_price", "max_price", "avg_price", "median_price"]
    return (
        _merge_bin_moments(histogram)
        .join(
            compute_median_prices(dated_trades, _SYMBOL_DAY_KEY, histogram),
            _SYMBOL_DAY_KEY,
        )
        .join(_compute_twap(dated_trades), _SYMBOL_DAY_KEY)
        .select(
            *_SYMBOL_DAY_KEY,
            "trade_count",
            *price_columns,
            "volatility",
            "vwap",
            "twap"
        )
    )


def _merge_bin_moments(histogram: DataFrame) -> DataFrame:
    """Merge histogram bins per symbol and day. Total variance is the within-bin plus the between-bin variance."""
    trade_count = col("trades")
    day_window = Window.partitionBy(_SYMBOL_DAY_KEY)
    sum_of_squares = F.sum(
        (col("variance") + (col("mean") - col("day_mean")) ** 2) * trade_count
    )
    price_varies = F.min("lowest") < F.max("highest")
    return (
        histogram.withColumn(
            "day_mean",
            F.sum(col("mean") * trade_count).over(day_window)
            / F.sum(trade_count).over(day_window),
        )
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(
            F.sum(trade_count).alias("trade_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            F.max("day_mean").alias("avg_price"),
            sqrt(
                try_divide(
                    when(price_varies, sum_of_squares).otherwise(0.0),
                    F.sum(trade_count) - 1,
                )
            ).alias("volatility"),
            (F.sum("turnover") / F.sum("volume")).alias("vwap"),
        )
    )


def _compute_twap(trades: DataFrame) -> DataFrame:
    """Average prices weighted by the time to the next trade, first within ten-minute blocks and then across them."""
    next_trade_ms = lead("trade_ms").over(
        Window.partitionBy("block_ms", *_SYMBOL_DAY_KEY).orderBy("trade_ms")
    )
    next_block_first_ms = lead("first_ms").over(
        Window.partitionBy(_SYMBOL_DAY_KEY).orderBy("block_ms")
    )
    day_end_ms = floor_to_multiple("block_ms", DAY) + DAY
    weighted_price_sum = coalesce("inside", lit(0.0)) + col("last_price") * (
        col("until_ms") - col("last_ms")
    )
    return (
        trades.groupBy(*_SYMBOL_DAY_KEY, "trade_ms")
        .agg(max_by("price", "record_id").alias("price"))
        .withColumn("block_ms", floor_to_multiple("trade_ms", _TWAP_BLOCK_MS))
        .withColumn("held_ms", next_trade_ms - col("trade_ms"))
        .groupBy("block_ms", *_SYMBOL_DAY_KEY)
        .agg(
            F.min("trade_ms").alias("first_ms"),
            F.max("trade_ms").alias("last_ms"),
            max_by("price", "trade_ms").alias("last_price"),
            F.sum(col("price") * col("held_ms")).alias("inside"),
        )
        .withColumn("until_ms", coalesce(next_block_first_ms, day_end_ms))
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(
            (
                F.sum(weighted_price_sum) / F.sum(col("until_ms") - col("first_ms"))
            ).alias("twap")
        )
    )
