"""Maintain stored window aggregates and the alerts derived from them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by, when

from tickloom.functions.clock import (
    TimeSemantics,
    date_literal,
    day_start_millis,
    epoch_micros,
    millis_to_utc_date,
)
from tickloom.operators.cleaning import is_valid_record
from tickloom.operators.reuse import materialize
from tickloom.operators.spikes import detect_window_alerts
from tickloom.operators.windows import (
    measures_from_totals,
    merge_total_aggs,
    price_aggregates,
    roll_up,
    compute_window_totals,
)
from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC
from tickloom.settings import DEFAULT_SPIKES, WINDOW_SECONDS, SpikeSettings
from tickloom.sources.store import Table, get_partition_values


def with_day(windows: DataFrame) -> DataFrame:
    """Add a ``day`` column with the window's UTC date, clamped to years 1 to 9999."""
    min_ms, max_ms = (lit(day_start_millis(day)) for day in (date.min, date.max))
    return windows.withColumn(
        "day", millis_to_utc_date(least(greatest("bucket_ms", min_ms), max_ms))
    )


def repartition_by_day(windows: DataFrame) -> DataFrame:
    """Rebalance windows by day so that each partition is written as a few evenly sized files."""
    return with_day(windows).hint("rebalance", "day")


def aggregates_table(spark: SparkSession, location: str) -> Table:
    """Return the window aggregates table under a job's output location."""
    return Table(spark, f"{location}/{AGGREGATES_TOPIC}", ["day"])


def alerts_table(spark: SparkSession, location: str) -> Table:
    """Return the alerts table under a job's output location."""
    return Table(spark, f"{location}/{ALERTS_TOPIC}", ["day"])


def stored_alerts(windows: DataFrame, threshold_pct: float) -> DataFrame:
    """Build rows for the alerts table, each tagged with the threshold that triggered it."""
    return repartition_by_day(
        detect_window_alerts(windows, threshold_pct).withColumn(
            "threshold_pct", lit(float(threshold_pct))
        )
    )


def build_alerts(
    trades: DataFrame, location: str, settings: SpikeSettings = DEFAULT_SPIKES
) -> Table:
    """Write arrival-time trade aggregates and their alerts, and return the alerts table."""
    spark = trades.sparkSession
    windows = repartition_by_day(
        price_aggregates(trades, settings.window_seconds, TimeSemantics.ARRIVAL)
    )
    stored_windows = aggregates_table(spark, location).replace(windows).read()
    return alerts_table(spark, location).replace(
        stored_alerts(stored_windows, settings.threshold_pct)
    )


def backfill_alerts(
    spark: SparkSession, location: str, day: date, threshold_pct: float
) -> Table:
    """Recompute one UTC day of :func:`build_alerts` output with a new threshold, leaving other partitions untouched.

    Reads the stored aggregates rather than trades. Each symbol's latest window before that day is its baseline.
    """
    settings = SpikeSettings(threshold_pct=threshold_pct)
    windows = (
        aggregates_table(spark, location).read().filter(col("day") <= date_literal(day))
    )
    return alerts_table(spark, location).replace_partitions(
        compute_alerts_since(windows, day, settings.threshold_pct), [day]
    )


def compute_alerts_since(
    windows: DataFrame, start_day: date, threshold_pct: float
) -> DataFrame:
    """Compute :func:`stored_alerts` for stored windows on or after ``start_day`` (UTC)."""
    is_before_start = col("day") < date_literal(start_day)
    baseline_windows = (
        windows.filter(is_before_start)
        .groupBy("symbol")
        .agg(
            F.max("bucket_ms").alias("bucket_ms"),
            max_by("avg_price", "bucket_ms").alias("avg_price"),
        )
    )
    return stored_alerts(
        windows.filter(~is_before_start).unionByName(
            baseline_windows, allowMissingColumns=True
        ),
        threshold_pct,
    )


def merge_load(
    trades: DataFrame, load_id: str, location: str, window_seconds: int = WINDOW_SECONDS
) -> Table:
    """Merge a batch of trades, however late, into stored event-time windows. Idempotent per ``load_id``.

    Stored windows hold running totals, so earlier trades are not needed. Only the day partitions affected by the
    load are read and rewritten.
    """
    table = Table(trades.sparkSession, location, ["day"])
    applied_load_ids = table.marks.get("loads", [])
    if table.marks.get("window_seconds", window_seconds) != window_seconds:
        raise ValueError(
            f"{location} holds windows of {table.marks['window_seconds']} seconds"
        )
    if load_id in applied_load_ids:
        return table
    metadata = {"loads": [*applied_load_ids, load_id], "window_seconds": window_seconds}
    totals = compute_window_totals(
        trades, window_seconds, TimeSemantics.EVENT
    ).withColumn("load_count", lit(1))
    if not table.version:
        return table.replace(repartition_by_day(totals), **metadata)
    totals = materialize(with_day(totals))
    affected_days = get_partition_values(totals, "day")
    merged = (
        table.read()
        .filter(col("day").isin(*map(date_literal, affected_days)))
        .unionByName(totals)
        .groupBy("bucket_ms", "symbol")
        .agg(*merge_total_aggs(), F.sum("load_count").cast("int").alias("load_count"))
    )
    return table.replace_partitions(
        repartition_by_day(merged), affected_days, **metadata
    )


def read_merged_windows(table: Table) -> DataFrame:
    """Read each window's price aggregates and load count from a table maintained by :func:`merge_load`."""
    return table.read().select(
        "symbol", "bucket_ms", *measures_from_totals(), "load_count"
    )


def compact_archive(archive: DataFrame, location: str, cutoff: datetime) -> Table:
    """Copy the archive, rolled up to hourly windows before the cutoff. Invalid records go to ``quarantine``."""
    spark = archive.sparkSession
    reason = when(col("trade_count") > 0, "not_finite").otherwise("no_trades")
    invalid_records = (
        archive.filter(~is_valid_record()).distinct().withColumn("reason", reason)
    )
    Table(spark, f"{location}/quarantine").replace(invalid_records)
    compacted = roll_up(archive, cutoff_ms=epoch_micros(cutoff) // 1000)
    return Table(spark, f"{location}/compacted", ["day"]).replace(
        repartition_by_day(compacted)
    )
