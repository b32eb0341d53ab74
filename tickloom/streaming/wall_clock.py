"""Processing-time aggregates and alerts for input without reliable timestamps."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, percentile_approx, unix_micros

from tickloom.operators.cleaning import filter_valid_trades
from tickloom.schemas import TRADES
from tickloom.settings import DEFAULT_SPIKES, WINDOW_SECONDS, SpikeSettings
from tickloom.sources.folders import Folder
from tickloom.sources.streams import FolderSource, Source
from tickloom.streaming.alerts import write_alerts
from tickloom.streaming.job import Locations, StreamJob, stop_all
from tickloom.streaming.windows import assign_windows, write_windows


def wall_clock_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
) -> StreamJob:
    """Build a job that writes aggregates and alerts over processing-time windows. Run it with ``start``.

    A heartbeat row every second advances the watermark, so a window closes on time even if no more trades arrive.
    Batch timestamps are checkpointed with the offsets, so a batch replayed after a restart keeps its window.
    """
    job = StreamJob(spark, source, locations)
    processing_time = current_timestamp().alias("clock")
    heartbeat = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=1, numPartitions=1)
        .load()
        .select(processing_time)
    )
    windowed_trades = assign_windows(
        filter_valid_trades(job.input()).select("*", processing_time),
        heartbeat,
        settings.window_ms,
        wait_ms=0,
    )
    write_windows(job, windowed_trades)
    write_alerts(job, settings.threshold_pct)
    return job


def replay_on_wall_clock(
    trades: DataFrame, locations: Locations, settings: SpikeSettings = DEFAULT_SPIKES
) -> StreamJob:
    """Replay stored trades through a :func:`wall_clock_job` in two windows, split at the median arrival time."""
    input_folder = Folder(trades.sparkSession, f"{locations.checkpoint}/played")
    input_folder.create()
    job = wall_clock_job(
        trades.sparkSession,
        FolderSource(input_folder.location, TRADES),
        locations,
        settings,
    )
    arrival_us = unix_micros("arrived_at")
    median_us = trades.agg(percentile_approx(arrival_us, 0.5)).first()[0]
    for split_condition in (
        () if median_us is None else (arrival_us <= median_us, arrival_us > median_us)
    ):
        trades.filter(split_condition).write.mode("append").parquet(
            input_folder.location
        )
        run_until_drained(job, settings.window_seconds)
    return job


def run_until_drained(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS
) -> StreamJob:
    """Run a :func:`wall_clock_job` until the watermark passes the last trade's window, then stop it."""

    def get_window_index(iso_timestamp: str) -> float:
        return datetime.fromisoformat(iso_timestamp).timestamp() // window_seconds

    queries = windows_query, alerts_query = job.start("250 milliseconds")
    try:
        # The first batch may only be a replay of an interrupted one, so treat the startup window as active.
        last_active_window = time.time() // window_seconds
        while not windows_query.awaitTermination(0.2):
            recent_progress = windows_query.recentProgress
            # Trades are timestamped shortly after their batch starts, so they may fall in the next window.
            timestamps = [
                progress.eventTime.get("max", progress.timestamp)
                for progress in recent_progress
                if progress.sources[0].numInputRows
            ]
            last_active_window = max(
                [last_active_window, *map(get_window_index, timestamps)]
            )
            if (
                recent_progress
                and get_window_index(recent_progress[-1].eventTime["watermark"])
                > last_active_window
            ):
                break
        alerts_query.processAllAvailable()
    finally:
        stop_all(queries)
    return job
