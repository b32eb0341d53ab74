"""Price aggregates per symbol and tumbling window.

``bucket_ms`` is the window's start time and orders a symbol's windows. ``window_start`` and ``window_end`` are the
minimum and maximum event time of its trades; in arrival-time windows, late trades can push them far outside the
window bounds. Empty windows produce no row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_subtract,
    when,
)

from tickloom.functions.clock import SECOND, TimeSemantics, floor_to_multiple
from tickloom.functions.columns import ColumnOrName
from tickloom.operators.cleaning import (
    deduplicate_records,
    filter_valid_records,
    filter_valid_trades,
)
from tickloom.settings import WINDOW_SECONDS, window_millis

MEASURES = (
    "window_start",
    "window_end",
    "avg_price",
    "min_price",
    "max_price",
    "total_volume",
    "trade_count",
)


def trade_total_aggs() -> list[Column]:
    """Return expressions that aggregate trades into totals. Totals store the price sum so they stay mergeable."""
    return [
        F.min("trade_ms").alias("window_start"),
        F.max("trade_ms").alias("window_end"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("volume").alias("total_volume"),
        count("price").alias("trade_count"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [
        *(F.min(name).alias(name) for name in ("window_start", "min_price")),
        *(F.max(name).alias(name) for name in ("window_end", "max_price")),
        *(
            F.sum(name).alias(name)
            for name in ("price_sum", "total_volume", "trade_count")
        ),
    ]


def measures_from_totals() -> list[ColumnOrName]:
    """Return the published measure columns for a row of totals. The average is a simple mean, not volume-weighted."""
    avg_price = (col("price_sum") / col("trade_count")).alias("avg_price")
    return [avg_price if name == "avg_price" else name for name in MEASURES]


def compute_window_totals(
    trades: DataFrame, window_seconds: int, clock: TimeSemantics, *extra_aggs: Column
) -> DataFrame:
    """Compute totals of valid trades per symbol and window, plus any extra aggregates."""
    bucket = floor_to_multiple(clock.millis, window_millis(window_seconds)).alias(
        "bucket_ms"
    )
    return (
        filter_valid_trades(trades)
        .groupBy(bucket, "symbol")
        .agg(*trade_total_aggs(), *extra_aggs)
    )


def price_aggregates(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    clock: TimeSemantics = TimeSemantics.EVENT,
) -> DataFrame:
    """Compute average, min and max price, total volume and trade count per symbol and window."""
    return compute_window_totals(trades, window_seconds, clock).select(
        "symbol", "bucket_ms", *measures_from_totals()
    )


def aggregate_prices_by_window_size(
    trades: DataFrame, sizes: Sequence[int], clock: TimeSemantics = TimeSemantics.EVENT
) -> DataFrame:
    """Compute price aggregates for several window sizes, given in seconds.

    Trades are scanned once, aggregated at the greatest common divisor of the sizes, and then rolled up to each size.
    """
    if not sizes:
        raise ValueError("name at least one window length")
    base_window_seconds = math.gcd(*map(window_millis, sizes)) // SECOND
    bucket = floor_to_multiple(
        "bucket_ms", col("window_seconds").cast("long") * SECOND
    ).alias("bucket_ms")
    return (
        compute_window_totals(trades, base_window_seconds, clock)
        .withColumn("window_seconds", explode(lit(sorted(set(sizes)))))
        .groupBy("window_seconds", "symbol", bucket)
        .agg(*merge_total_aggs())
        .select("window_seconds", "symbol", "bucket_ms", *measures_from_totals())
    )


def find_out_of_window_trades(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return arrival-time windows containing late or early trades, and the average price with and without them."""
    window_ms = window_millis(window_seconds)
    is_late = col("trade_ms") < col("bucket_ms")
    is_early = col("trade_ms") >= col("bucket_ms") + window_ms
    return (
        filter_valid_trades(trades)
        .withColumn(
            "bucket_ms", floor_to_multiple(TimeSemantics.ARRIVAL.millis, window_ms)
        )
        .groupBy("symbol", "bucket_ms")
        .agg(
            count("*").alias("trade_count"),
            count_if(is_late).alias("late_count"),
            count_if(is_early).alias("early_count"),
            F.max(try_subtract(TimeSemantics.ARRIVAL.millis, "trade_ms")).alias(
                "max_delay_ms"
            ),
            avg("price").alias("avg_price"),
            avg(when(~is_late & ~is_early, col("price"))).alias("on_time_avg_price"),
        )
        .filter(col("late_count") + col("early_count") > 0)
    )


def roll_up(
    archive: DataFrame,
    cutoff_ms: int,
    old_seconds: int = 3600,
    new_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Roll up archived records into coarse windows before the cutoff and fine windows at or after it."""
    is_before_cutoff = col("bucket_ms") < cutoff_ms
    window_seconds = when(is_before_cutoff, old_seconds).otherwise(new_seconds)
    window_ms = when(is_before_cutoff, window_millis(old_seconds)).otherwise(
        window_millis(new_seconds)
    )
    return (
        deduplicate_records(filter_valid_records(archive), *MEASURES)
        .withColumn("price_sum", col("avg_price") * col("trade_count"))
        .groupBy(
            "symbol",
            floor_to_multiple("bucket_ms", window_ms).alias("bucket_ms"),
            window_seconds.alias("window_seconds"),
        )
        .agg(*merge_total_aggs())
        .select("symbol", "bucket_ms", "window_seconds", *measures_from_totals())
    )
