"""Streaming price spike alerts.

One query writes closed arrival-time windows to ``price_aggregates``. A second streams from that table, keeps each
symbol's latest average in state and writes ``alerts``. The stateful operator therefore processes one row per window
rather than individual trades.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from tickloom.functions.clock import (
    MINUTE,
    epoch_micros,
    timestamp_literal,
    millis_to_utc_date,
    timestamp_to_utc_date,
)
from tickloom.functions.columns import is_finite, last_by
from tickloom.operators.cleaning import RECORD_ORDER, is_valid_trade
from tickloom.operators.spikes import ALERT_COLUMNS, filter_spikes
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    Framing,
    decode_trades,
    is_readable,
    record_columns,
    record_value,
)
from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC, TRADES_TOPIC
from tickloom.settings import (
    DEFAULT_SCHEMA_IDS,
    DEFAULT_SPIKES,
    WINDOW_SECONDS,
    SpikeSettings,
    window_millis,
)
from tickloom.sources.registry import Registry
from tickloom.sources.store import Table
from tickloom.sources.streams import FolderSource, KafkaTopic, Source
from tickloom.streaming.job import Locations, StreamJob, get_latest_arrival
from tickloom.streaming.state import apply_with_state
from tickloom.streaming.windows import write_arrival_windows

QUARANTINE = "quarantine"
NOTIFICATIONS = "notifications"
OUTPUT_LOG = "output_log"

StartPosition = Literal["earliest", "latest"] | datetime

# Archived averages are passed to the spike detector as windows that sort before all others.
_ARCHIVE_BUCKET_SENTINEL = -(2**63)


def topic_alerts_job(
    spark: SparkSession,
    source: Source,
    registry: Registry,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
    start: StartPosition = "earliest",
) -> StreamJob:
    """Build a job that writes ``price_aggregates`` and ``alerts`` from framed trades and quarantines invalid ones."""
    job = StreamJob(spark, source, locations)
    decoded = decode_trades(_read_input_from(job, start), registry)
    reason = when(~is_readable(), col("frame_status")).when(
        ~is_valid_trade(), "not_finite"
    )
    trade_columns = [*record_columns(TRADES_TOPIC), "arrived_at"]
    source_columns = [*POSITION_COLUMNS, "record_value"]
    quarantine_columns = (
        when(reason.isNotNull(), col(name)).alias(name) for name in source_columns
    )
    job.write_sections(
        "decoded",
        decoded.select(*trade_columns, *quarantine_columns, reason.alias("reason")),
        section=when(col("reason").isNull(), "usable").otherwise(QUARANTINE),
        day=timestamp_to_utc_date("arrived_at"),
        columns={
            "usable": trade_columns,
            QUARANTINE: [*source_columns, "arrived_at", "reason"],
        },
    )
    write_arrival_windows(job, job.in_arrival_order("usable"), settings.window_seconds)
    write_alerts(job, settings.threshold_pct)
    return job


def trade_alerts_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
    start: StartPosition = "earliest",
) -> StreamJob:
    """Build a job that writes ``price_aggregates`` and ``alerts`` from decoded trades."""
    job = StreamJob(spark, source, locations)
    write_arrival_windows(
        job, job.ordered_input(_read_input_from(job, start)), settings.window_seconds
    )
    write_alerts(job, settings.threshold_pct)
    return job


def warm_start_job(
    spark: SparkSession,
    source: Source,
    archive: DataFrame,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
) -> StreamJob:
    """Like :func:`trade_alerts_job`, but compare each symbol's first window with its latest archived average.

    The archive is read only on the first run. The ``from_archive`` column flags alerts based on an archived average.
    """
    job = StreamJob(spark, source, locations)
    seed_table = Table(spark, job.notes("archived-averages").location)
    if not seed_table.version:
        seed_table.replace(
            archive.where(is_finite("avg_price"))
            .groupBy("symbol")
            .agg(last_by("avg_price", RECORD_ORDER).alias("avg_price"))
            .withColumns(
                {
                    "bucket_ms": lit(_ARCHIVE_BUCKET_SENTINEL),
                    "window_start": lit(_ARCHIVE_BUCKET_SENTINEL),
                }
            )
        )
    write_arrival_windows(job, job.ordered_input(), settings.window_seconds)
    archived = FolderSource(
        seed_table.folders[0], seed_table.read().schema.toDDL()
    ).stream(spark)
    windows_with_prev = with_previous_window(
        job.follow(AGGREGATES_TOPIC).unionByName(archived, allowMissingColumns=True)
    )
    from_archive = (col("prev_bucket_ms") == _ARCHIVE_BUCKET_SENTINEL).alias(
        "from_archive"
    )
    _write_spikes(job, windows_with_prev, settings.threshold_pct, from_archive)
    return job


def notification_job(
    spark: SparkSession,
    source: Source,
    instruments: DataFrame,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
    cooldown_ms: int = 5 * MINUTE,
) -> StreamJob:
    """Build a job that alerts on per-instrument thresholds and writes throttled alerts to ``notifications``.

    Each symbol gets at most one notification per cooldown period. ``suppressed_before`` counts the alerts suppressed
    since the previous notification.
    """
    job = StreamJob(spark, source, locations)
    write_arrival_windows(job, job.ordered_input(), settings.window_seconds)
    # Avoid a broadcast join, which would collect all instruments again for every micro-batch.
    thresholds = instruments.select("symbol", "threshold_pct").hint("shuffle_hash")
    windows_with_prev = with_previous_window(job.follow(AGGREGATES_TOPIC)).join(
        thresholds, "symbol", "left"
    )
    _write_spikes(
        job,
        windows_with_prev,
        coalesce(nanvl("threshold_pct", lit(None)), lit(settings.threshold_pct)),
    )

    def throttle(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        alerts = _sort_windows(batches)
        last_sent_ms, suppressed_count = state.getOption or (None, 0)
        suppressed_before = {}
        for row_index, bucket_ms in enumerate(alerts["bucket_ms"].tolist()):
            if last_sent_ms is not None and bucket_ms - last_sent_ms < cooldown_ms:
                suppressed_count += 1
            else:
                suppressed_before[row_index], last_sent_ms, suppressed_count = (
                    suppressed_count,
                    bucket_ms,
                    0,
                )
        state.update((last_sent_ms, suppressed_count))
        if suppressed_before:
            yield alerts.iloc[list(suppressed_before)].assign(
                suppressed_before=list(suppressed_before.values())
            )

    notifications = apply_with_state(
        job.follow(ALERTS_TOPIC)
        .select("symbol", "bucket_ms", "change_percent")
        .groupBy("symbol"),
        throttle,
        output="symbol string, bucket_ms bigint, change_percent double, suppressed_before bigint",
        state="last_sent_ms bigint, suppressed bigint",
    )
    job.write(NOTIFICATIONS, notifications, day=millis_to_utc_date("bucket_ms"))
    return job


def publish_outputs(
    job: StreamJob,
    framing: Framing = DEFAULT_SCHEMA_IDS,
    kafka: KafkaTopic | None = None,
    window_seconds: int = WINDOW_SECONDS,
    num_partitions: int = 8,
) -> StreamJob:
    """Extend a job to publish its aggregates and alerts to ``output_log`` as framed, unkeyed records.

    A record's ``emitted_at`` is the last millisecond of its window. If ``kafka`` is set, the records are also sent to
    the ``price_aggregates`` and ``alerts`` topics on its brokers.
    """
    emitted_at = timestamp_millis(
        col("bucket_ms") + window_millis(window_seconds) - 1
    ).alias("emitted_at")
    partition = pmod(xxhash64("symbol", "bucket_ms"), lit(num_partitions)).alias(
        "partition_id"
    )
    records_by_topic = {
        topic: job.follow(topic).select(
            lit(topic).alias("topic"),
            partition,
            "symbol",
            record_value(topic, framing),
            emitted_at,
        )
        for topic in (AGGREGATES_TOPIC, ALERTS_TOPIC)
    }
    job.write("framed_outputs", DataFrame.union(*records_by_topic.values()))
    for topic, records in records_by_topic.items() if kafka else ():
        job.publish(records, replace(kafka, topic=topic))
    columns = ["topic", *POSITION_COLUMNS, "record_value", "emitted_at"]
    order_by = ["emitted_at", "symbol"]
    job.write_log(
        OUTPUT_LOG,
        "framed_outputs",
        ["topic", "partition_id"],
        order_by,
        lambda df: df.select(columns),
    )
    return job


def write_alerts(job: StreamJob, threshold_pct: float) -> None:
    """Add a query that writes ``alerts`` from the job's ``price_aggregates`` output."""
    _write_spikes(
        job, with_previous_window(job.follow(AGGREGATES_TOPIC)), threshold_pct
    )


def with_previous_window(windows: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the previous window's average price and bucket to each closed window.

    Columns that alerts do not need are dropped unless listed in ``extra_columns``.
    """

    def attach_previous(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows = _sort_windows(batches)
        averages = rows["avg_price"].to_numpy()
        buckets = rows["bucket_ms"].to_numpy()
        prev_average, prev_bucket = state.getOption or (np.nan, buckets[0])
        state.update((float(averages[-1]), int(buckets[-1])))
        yield rows.assign(
            prev_avg_price=np.append(prev_average, averages[:-1]),
            prev_bucket_ms=np.append(prev_bucket, buckets[:-1]),
        )

    projected = windows.select(
        "symbol", "bucket_ms", "window_start", "avg_price", *extra_columns
    )
    state_schema = "prev_avg_price double, prev_bucket_ms bigint"
    return apply_with_state(
        projected.groupBy("symbol"),
        attach_previous,
        f"{projected.schema.toDDL()}, {state_schema}",
        state_schema,
    )


def _sort_windows(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Sort one symbol's windows by bucket. Input is bounded to one row per window interval in the micro-batch."""
    return pd.concat(batches).sort_values("bucket_ms")


def _write_spikes(
    job: StreamJob,
    windows_with_prev: DataFrame,
    threshold_pct: float | Column,
    *extra_columns: Column,
) -> None:
    alerts = filter_spikes(windows_with_prev, threshold_pct).select(
        *ALERT_COLUMNS, *extra_columns
    )
    job.write(ALERTS_TOPIC, alerts, day=millis_to_utc_date("bucket_ms"))


def _read_input_from(job: StreamJob, start: StartPosition) -> DataFrame:
    """Read the input from ``start``. The position is persisted on the first run, so a restart never skips ahead."""
    if not isinstance(start, datetime) and start not in ("earliest", "latest"):
        raise ValueError(f"start at 'earliest', 'latest' or a time, not at {start!r}")
    if start == "latest" and isinstance(job.source, KafkaTopic):
        return replace(job.source, starting_offsets=start).stream(job.spark)

    def get_cutoff_micros() -> int | None:
        if isinstance(start, datetime):
            return epoch_micros(start) - 1
        return get_latest_arrival(job.spark, job.source) if start == "latest" else None

    skip_until = job.remember("skip_until", get_cutoff_micros)
    return (
        job.input()
        if skip_until is None
        else job.input().where(col("arrived_at") > timestamp_literal(skip_until))
    )
