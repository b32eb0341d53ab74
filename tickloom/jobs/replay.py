"""Replay a feed capture through every stage: trades, aggregates, alerts and the daily report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickloom.functions.clock import TimeSemantics, date_literal, millis_to_utc_date
from tickloom.jobs.aggregates import (
    aggregates_table,
    compute_alerts_since,
    alerts_table,
    repartition_by_day,
    stored_alerts,
)
from tickloom.jobs.intake import read_accepted, ingest_feed
from tickloom.jobs.reports import sort_report, report_table
from tickloom.operators.daily import summarize_daily
from tickloom.operators.windows import price_aggregates
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings
from tickloom.sources.store import Table


def replay_feed(
    messages: DataFrame, location: str, settings: SpikeSettings = DEFAULT_SPIKES
) -> Table:
    """Incrementally update the tables under ``location`` from the messages and return the CSV report.

    Each stage reads its upstream table and records the versions and settings it was built from. After an interruption
    or a settings change, only stages whose inputs changed are recomputed. New messages invalidate the aggregates for
    their days and all alerts from the earliest of those days onward, because each window is compared with the previous
    one regardless of its age.
    """
    spark = messages.sparkSession
    trades = ingest_feed(messages, f"{location}/trades")
    windows = _update_windows(
        aggregates_table(spark, location), trades, settings.window_seconds
    )
    alerts = _update_alerts(
        alerts_table(spark, location), windows, settings.threshold_pct
    )
    report = report_table(spark, f"{location}/report")
    inputs = [windows.version, alerts.version]
    if report.marks.get("built_from") == inputs:
        return report
    return report.replace(
        _build_report(windows.read(), alerts.read()), built_from=inputs
    )


def _update_windows(windows: Table, trades: Table, window_seconds: int) -> Table:
    def aggregate_windows(df: DataFrame) -> DataFrame:
        arrivals = df.withColumnRenamed("received_at", "arrived_at")
        return repartition_by_day(
            price_aggregates(arrivals, window_seconds, TimeSemantics.ARRIVAL)
        )

    stale_days = _find_stale_days(windows, trades, window_seconds)
    inputs = [trades.version, window_seconds]
    if stale_days is None:
        return windows.replace(
            aggregate_windows(read_accepted(trades)), built_from=inputs
        )
    if not stale_days:
        return windows
    affected_trades = read_accepted(trades).filter(
        col("day").isin(*map(date_literal, stale_days))
    )
    return windows.replace_partitions(
        aggregate_windows(affected_trades), stale_days, built_from=inputs
    )


def _update_alerts(alerts: Table, windows: Table, threshold_pct: float) -> Table:
    stale_days = _find_stale_days(alerts, windows, threshold_pct)
    inputs = [windows.version, threshold_pct]
    if stale_days is None:
        return alerts.replace(
            stored_alerts(windows.read(), threshold_pct), built_from=inputs
        )
    if not stale_days:
        return alerts
    days_to_replace = [
        day
        for day in map(date.fromisoformat, alerts.changed_since(0, "day"))
        if day >= stale_days[0]
    ]
    return alerts.replace_partitions(
        compute_alerts_since(windows.read(), stale_days[0], threshold_pct),
        days_to_replace,
        built_from=inputs,
    )


def _find_stale_days(table: Table, source: Table, setting: float) -> list[date] | None:
    """Return the sorted days that changed in the source since the table was built, or None if it needs a full rebuild."""
    source_version, previous_setting = table.marks.get("built_from", (0, None))
    days = source.changed_since(source_version, "day")
    return (
        None
        if previous_setting != setting or None in days
        else sorted(map(date.fromisoformat, days))
    )


def _build_report(windows: DataFrame, alerts: DataFrame) -> DataFrame:
    alert_counts = alerts.groupBy(
        "symbol", millis_to_utc_date("bucket_ms").alias("trade_day")
    ).agg(count("*").alias("alert_count"))
    metric_columns = [
        "volatility",
        "min_price",
        "max_price",
        "avg_price",
        "move_percent",
        "mover_rank",
    ]
    return sort_report(
        summarize_daily(windows)
        .join(alert_counts, ["symbol", "trade_day"], "left")
        .fillna(0, ["alert_count"])
        .select("symbol", "trade_day", "trade_count", "alert_count", *metric_columns)
    )
