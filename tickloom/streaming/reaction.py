"""Measure spike propagation: trading activity in other listings of the same asset right after an alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.clock import MINUTE, millis_to_utc_date
from tickloom.operators.spikes import is_spike
from tickloom.schemas import AGGREGATES_TOPIC
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings
from tickloom.sources.streams import Source
from tickloom.streaming.alerts import with_previous_window
from tickloom.streaming.job import Locations, StreamJob
from tickloom.streaming.windows import assign_windows, write_arrival_windows

EVALUATED_WINDOWS = "judged_windows"
REACTIONS = "reactions"


def reaction_job(
    spark: SparkSession,
    source: Source,
    instruments: DataFrame,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
    horizon_ms: int = 2 * MINUTE,
) -> StreamJob:
    """For each alert, write each related symbol's trading in the horizon after the alert window to ``reactions``.

    The horizon is a whole number of windows, so window aggregates replace raw trades and no stream-stream join is
    needed. Each alert is fanned out to its related symbols, and a sliding aggregation per symbol combines one window's
    alerts with the totals of the following windows. When the horizon ends, the result is emitted and its state evicted.
    """
    if horizon_ms <= 0 or horizon_ms % settings.window_ms:
        raise ValueError(
            f"the horizon must be a positive multiple of {settings.window_ms} ms, got {horizon_ms}"
        )
    job = StreamJob(spark, source, locations)
    job.pin(horizon_ms=horizon_ms)
    listings = instruments.select("symbol", "base_asset").dropna()
    cross_listed_assets = (
        listings.groupBy("base_asset").count().filter(col("count") > 1)
    )
    cross_listed_symbols = listings.join(cross_listed_assets, "base_asset", "left_semi")
    trades = job.ordered_input(
        job.input().join(cross_listed_symbols, "symbol", "left_semi")
    )
    write_arrival_windows(job, trades, settings.window_seconds)

    with_previous_df = with_previous_window(
        job.follow(AGGREGATES_TOPIC), "trade_count", "total_volume"
    )
    evaluated_df = with_previous_df.withColumn(
        "is_alert", is_spike(settings.threshold_pct)
    )
    job.write(EVALUATED_WINDOWS, evaluated_df, day=millis_to_utc_date("bucket_ms"))

    windows = job.follow(EVALUATED_WINDOWS)
    events = windows.unionByName(
        _fan_out_alerts(windows, listings), allowMissingColumns=True
    )
    sliding_windows = assign_windows(
        events.withColumn("clock", timestamp_millis("bucket_ms")),
        job.closing_ticks(settings.window_ms, ahead_ms=horizon_ms),
        window_ms=settings.window_ms + horizon_ms,
        wait_ms=0,
        slide_ms=settings.window_ms,
    )
    job.write(
        REACTIONS,
        _aggregate_reactions(sliding_windows),
        day=millis_to_utc_date("bucket_ms"),
    )
    return job


def _fan_out_alerts(windows: DataFrame, listings: DataFrame) -> DataFrame:
    """Pair each alert's symbol (``alerting``) with every other listing (``symbol``) of the same asset."""
    return (
        windows.filter("is_alert")
        .join(listings, "symbol")
        .select("bucket_ms", "base_asset", col("symbol").alias("alerting"))
        .join(listings, "base_asset")
        .filter(col("symbol") != col("alerting"))
    )


def _aggregate_reactions(sliding_windows: DataFrame) -> DataFrame:
    """Combine the alerts in each sliding window's first bucket with the trade metrics of its remaining buckets."""
    is_first_bucket = col("bucket_ms") == unix_millis("window.start")
    metrics = {
        "trade_count": F.sum("trade_count"),
        "total_volume": F.sum("total_volume"),
        "avg_price": F.sum(col("avg_price") * col("trade_count"))
        / F.sum("trade_count"),
    }
    # Closing ticks must pass this filter, or Spark drops them before the watermark and the last windows never close.
    is_tick = col("bucket_ms").isNull()
    return (
        sliding_windows.filter(
            is_tick | (is_first_bucket == col("alerting").isNotNull())
        )
        .groupBy("window", col("symbol").alias("related_symbol"))
        .agg(
            collect_list("alerting").alias("alerting"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .filter(col("trade_count") > 0)
        .withColumn("bucket_ms", unix_millis("window.start"))
        .select(
            explode("alerting").alias("symbol"), "bucket_ms", "related_symbol", *metrics
        )
    )
