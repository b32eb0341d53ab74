"""Windowed price aggregates over a trade stream. Each window is written once on close, then evicted from state.

Spark's built-in aggregation combines trades before the shuffle, so a hot symbol sends one row per task and window
to the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.clock import (
    MINUTE,
    TimeSemantics,
    millis_to_utc_date,
    timestamp_to_utc_date,
)
from tickloom.operators.cleaning import is_valid_trade, filter_valid_trades
from tickloom.operators.windows import measures_from_totals, trade_total_aggs
from tickloom.schemas import AGGREGATES_TOPIC
from tickloom.settings import WINDOW_SECONDS, window_millis
from tickloom.sources.streams import Source
from tickloom.streaming.job import Locations, StreamJob
from tickloom.streaming.relay import SPAN_COLUMNS

REJECTED_TRADES = "not_admitted"


def assign_windows(
    df: DataFrame,
    heartbeats: DataFrame,
    window_ms: int,
    wait_ms: int,
    slide_ms: int | None = None,
) -> DataFrame:
    """Add a ``window`` column based on ``clock``, with a watermark delay of ``wait_ms``.

    A window closes once a data or heartbeat row is ``wait_ms`` past its end. Heartbeats are null in all other
    columns. Filter them out only after the aggregation, or Spark pushes the filter down below the watermark.
    """
    window = F.window(
        "clock", f"{window_ms} milliseconds", f"{slide_ms or window_ms} milliseconds"
    )
    watermarked_df = df.unionByName(heartbeats, allowMissingColumns=True).withWatermark(
        "clock", f"{wait_ms} milliseconds"
    )
    return watermarked_df.withColumn("window", window)


def write_windows(job: StreamJob, trades: DataFrame) -> None:
    """Add a sink for the price aggregates of trades from :func:`assign_windows`, with a ``stored_at`` timestamp."""
    aggregates = (
        trades.groupBy("window", "symbol")
        .agg(*trade_total_aggs())
        .filter(col("trade_count") > 0)
        .select(
            "symbol",
            unix_millis("window.start").alias("bucket_ms"),
            *measures_from_totals(),
        )
    )
    job.write(
        AGGREGATES_TOPIC,
        aggregates.withColumn("stored_at", current_timestamp()),
        day=millis_to_utc_date("bucket_ms"),
    )


def write_arrival_windows(
    job: StreamJob,
    trades: DataFrame,
    window_seconds: int,
    slide_seconds: int | None = None,
) -> None:
    """Add a sink for arrival-time window aggregates of valid trades. The input must be in arrival order."""
    window_ms = window_millis(window_seconds)
    wait_ms = job.source.disorder_ms
    slide_ms = window_ms if slide_seconds is None else window_millis(slide_seconds)
    job.pin(window_ms=window_ms, slide_ms=slide_ms)
    heartbeats = job.closing_ticks(slide_ms, ahead_ms=window_ms - slide_ms + wait_ms)
    valid_trades = filter_valid_trades(trades).withColumn("clock", col("arrived_at"))
    write_windows(
        job, assign_windows(valid_trades, heartbeats, window_ms, wait_ms, slide_ms)
    )


def sliding_windows_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = 10,
) -> StreamJob:
    """Build a job that writes arrival-time windows, sliding every ``slide_seconds``, to ``price_aggregates``."""
    job = StreamJob(spark, source, locations)
    write_arrival_windows(job, job.ordered_input(), window_seconds, slide_seconds)
    return job


def filter_on_time_trades(
    job: StreamJob, max_delay_ms: int, max_lead_ms: int
) -> DataFrame:
    """Return valid trades within the allowed delay and lead, with ``SPAN_COLUMNS`` and event time as ``clock``.

    Rejected trades are written to ``not_admitted`` with a reason. Comparing a trade's event time to its arrival
    time, rather than the watermark, makes the result independent of batching and prevents one future-dated trade
    from closing every window. Accepted trades are at most ``max_delay_ms + max_lead_ms`` out of order.
    """
    if min(max_delay_ms, max_lead_ms) < 0:
        raise ValueError("the allowed delay and lead cannot be negative")
    rejection_reason = (
        when(~is_valid_trade().eqNullSafe(True), "unusable")
        .when(col("trade_ms") < TimeSemantics.ARRIVAL.millis - max_delay_ms, "too_late")
        .when(
            col("trade_ms") > TimeSemantics.ARRIVAL.millis + max_lead_ms, "future_dated"
        )
    )
    event_time = timestamp_millis("trade_ms")
    trades = job.ordered_input(clock=when(rejection_reason.isNull(), event_time))
    rejected_trades = (
        trades.drop(*SPAN_COLUMNS)
        .withColumn("reason", rejection_reason)
        .filter(rejection_reason.isNotNull())
    )
    job.write(REJECTED_TRADES, rejected_trades, day=timestamp_to_utc_date("arrived_at"))
    return trades.filter(rejection_reason.isNull()).withColumn("clock", event_time)


def event_windows_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    window_seconds: int = WINDOW_SECONDS,
    max_delay_ms: int = 10 * MINUTE,
    max_lead_ms: int = MINUTE,
) -> StreamJob:
    """Build a job that writes each event-time window to ``price_aggregates`` once no on-time trade can update it."""
    job = StreamJob(spark, source, locations)
    window_ms = window_millis(window_seconds)
    wait_ms = max_delay_ms + max_lead_ms + source.disorder_ms
    job.pin(window_ms=window_ms)
    trades = filter_on_time_trades(job, max_delay_ms, max_lead_ms)
    heartbeats = job.closing_ticks(
        window_ms, ahead_ms=max_lead_ms + window_ms + wait_ms
    )
    write_windows(job, assign_windows(trades, heartbeats, window_ms, wait_ms))
    return job
