"""Detect symbols that stop trading. Empty windows emit no rows, so an outage would otherwise go undetected."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions.clock import MINUTE, floor_div, millis_to_utc_date
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.sources.streams import Source
from tickloom.streaming.job import Locations, StreamJob
from tickloom.streaming.state import apply_with_state
from tickloom.streaming.windows import assign_windows

ACTIVITY = "activity"
NOTICES = "notices"
SILENCE_THRESHOLD_MS = 15 * MINUTE


def silence_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    limit_ms: int = SILENCE_THRESHOLD_MS,
) -> StreamJob:
    """Write a ``silent`` notice when a symbol has no trades for over ``limit_ms``, and ``resumed`` on its next trade.

    Trades are first aggregated into ``activity`` as each symbol's first and last arrival per minute. Timeouts use
    event time, so the notice is triggered when other symbols' trades advance the watermark.
    """
    if limit_ms <= 0:
        raise ValueError(f"the limit must be positive, got {limit_ms}")
    job = StreamJob(spark, source, locations)
    job.pin(limit_ms=limit_ms)
    job.write(
        ACTIVITY,
        _aggregate_activity(job, min(MINUTE, limit_ms)),
        day=millis_to_utc_date(floor_div("last_us", 1000)),
    )
    job.write(NOTICES, _detect_silences(job.follow(ACTIVITY), limit_ms * 1000))
    return job


def read_silences(job: StreamJob, limit_ms: int = SILENCE_THRESHOLD_MS) -> DataFrame:
    """Return one row per silence. Ongoing silences have a null ``resumed_at`` and are measured to the latest arrival."""
    ended_df = (
        job.read(NOTICES)
        .where(col("notice") == "resumed")
        .withColumnRenamed("effective_at", "resumed_at")
    )
    activity = job.read(ACTIVITY)
    last_seen_df = activity.groupBy("symbol").agg(
        timestamp_micros(F.max("last_us")).alias("last_seen_at")
    )
    stream_end_us = activity.agg(F.max("last_us")).scalar()
    gap_us = coalesce(unix_micros("resumed_at"), stream_end_us) - unix_micros(
        "last_seen_at"
    )
    return (
        ended_df.unionByName(last_seen_df, allowMissingColumns=True)
        .withColumn("gap_us", gap_us)
        .where(col("gap_us") > limit_ms * 1000)
        .select(
            "symbol",
            "last_seen_at",
            "resumed_at",
            floor_div("gap_us", 1000).alias("silence_ms"),
        )
    )


def _aggregate_activity(job: StreamJob, window_ms: int) -> DataFrame:
    """Compute each symbol's first and last arrival per window. Windows are too short to contain a whole silence."""
    watermark_delay_ms = job.source.disorder_ms
    arrivals = job.ordered_input(
        filter_valid_trades(job.input()).select("symbol", "arrived_at")
    ).select(
        "symbol",
        col("arrived_at").alias("clock"),
        unix_micros("arrived_at").alias("micros"),
    )
    return (
        assign_windows(
            arrivals,
            job.closing_ticks(window_ms, watermark_delay_ms),
            window_ms,
            watermark_delay_ms,
        )
        .groupBy("window", "symbol")
        .agg(F.min("micros").alias("first_us"), F.max("micros").alias("last_us"))
        .where(col("last_us").isNotNull())
        .drop("window")
    )


def _detect_silences(activity: DataFrame, limit_us: int) -> DataFrame:
    """Report ongoing silences on state timeout, and silences that have already ended when their batch is processed."""

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_seen_us, is_reported = state.getOption or (None, False)
        notices = []
        if state.hasTimedOut:
            notices.append(("silent", last_seen_us, last_seen_us + limit_us))
        else:
            spans = (
                span
                for batch in batches
                for span in zip(batch["first_us"].tolist(), batch["last_us"].tolist())
            )
            for first_us, last_us in sorted(spans):
                if last_seen_us is not None and first_us - last_seen_us > limit_us:
                    if not is_reported:
                        notices.append(
                            ("silent", last_seen_us, last_seen_us + limit_us)
                        )
                    notices.append(("resumed", last_seen_us, first_us))
                last_seen_us, is_reported = last_us, False
            state.setTimeoutTimestamp(
                max((last_seen_us + limit_us) // 1000, state.getCurrentWatermarkMs())
            )
        state.update((last_seen_us, state.hasTimedOut))
        if notices:
            yield pd.DataFrame(
                notices, columns=["notice", "last_seen_us", "effective_us"]
            ).assign(symbol=key[0])

    timestamped_df = activity.select(
        "symbol", "first_us", "last_us", timestamp_micros("last_us").alias("clock")
    )
    notices = apply_with_state(
        timestamped_df.withWatermark("clock", "0 seconds").groupBy("symbol"),
        update_state,
        output="symbol string, notice string, last_seen_us bigint, effective_us bigint",
        state="last_seen_us bigint, is_reported boolean",
        timeout=GroupStateTimeout.EventTimeTimeout,
    )
    timestamp_cols = (
        timestamp_micros(f"{name}_us").alias(f"{name}_at")
        for name in ("last_seen", "effective")
    )
    return notices.select("symbol", "notice", *timestamp_cols)
