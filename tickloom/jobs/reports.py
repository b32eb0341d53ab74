"""Write the daily report to CSV and the console, or maintain it as a table refreshed incrementally from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, unix_micros, when

from tickloom.functions.clock import (
    DAY,
    day_start_millis,
    timestamp_literal,
    millis_to_utc_date,
)
from tickloom.operators.cleaning import filter_valid_records
from tickloom.operators.daily import summarize_archive
from tickloom.operators.reuse import materialize
from tickloom.sources.store import Table, get_partition_values


def report_table(spark: SparkSession, location: str) -> Table:
    """Return the report table, stored as CSV with a header."""
    return Table(spark, location, file_format="csv")


def sort_report(summary: DataFrame) -> DataFrame:
    return summary.orderBy("trade_day", "mover_rank")


def write_daily_report(archive: DataFrame, location: str) -> Table:
    """Overwrite the CSV report with a summary of the archive and print the latest top movers."""
    report = sort_report(summarize_archive(archive))
    table = report_table(archive.sparkSession, location).replace(report)
    print_summary(table)
    return table


def print_summary(report: Table, top_n: int = 3, days: int = 7) -> None:
    """Print the location of the full report and the ``top_n`` movers for the last ``days`` days."""
    print(f"Top movers by day; the whole report is in {', '.join(report.folders)}")
    (
        report.read()
        .filter(col("mover_rank") <= top_n)
        .orderBy(desc("trade_day"), "mover_rank")
        .select(
            "trade_day",
            "mover_rank",
            "symbol",
            F.round("move_percent", 2).alias("move_percent"),
            "volatility",
        )
        .show(top_n * days, truncate=40)
    )


def refresh_daily_report(archive: DataFrame, location: str) -> Table:
    """Recompute the report partitions for days that have received records since the last refresh.

    The table tracks a high watermark (the latest ``stored_at`` processed) and the row count at that exact timestamp,
    since more such rows may still arrive. A late record causes its day's entire ranking to be recomputed; other days
    are neither read nor written. Raises ``ValueError`` if a record has no ``stored_at``.
    """
    table = Table(archive.sparkSession, location, ["trade_day"])
    records = filter_valid_records(archive).withColumn(
        "trade_day", millis_to_utc_date("bucket_ms")
    )
    watermark = table.marks.get("covered_until")
    stored_at = col("stored_at")
    stored_us = unix_micros("stored_at")
    recent = (
        records
        if watermark is None
        else records.filter(
            stored_at.isNull() | (stored_at >= timestamp_literal(watermark))
        )
    )
    daily_stats = materialize(
        recent.groupBy("trade_day").agg(
            F.max(stored_us).alias("until"),
            count_if(stored_us == lit(watermark)).alias("at_mark"),
            count_if(stored_at.isNull()).alias("unstamped"),
        )
    )
    new_watermark, count_at_watermark, null_count = daily_stats.agg(
        F.max("until"), F.sum("at_mark"), F.sum("unstamped")
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} records have no stored_at, so it cannot be told whether they are new"
        )
    is_count_unchanged = (
        watermark is not None and count_at_watermark == table.marks.get("rows_at_mark")
    )
    days = get_partition_values(
        (
            daily_stats.filter(col("until") > watermark)
            if is_count_unchanged
            else daily_stats
        ),
        "trade_day",
    )
    if table.version and not days:
        return table
    count_at_new_watermark = (
        records.filter(stored_at == timestamp_literal(new_watermark)).count()
        if days
        else 0
    )
    # The range predicate enables file skipping; the isin filter then selects the exact days.
    in_range = (
        col("bucket_ms").between(
            day_start_millis(days[0]), day_start_millis(days[-1]) + DAY - 1
        )
        if days
        else lit(False)
    )
    affected_records = records.filter(
        in_range & col("trade_day").isin(days) & (stored_us <= lit(new_watermark))
    )
    stored_at_aggs = [
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
    ]
    summary = summarize_archive(
        affected_records, *stored_at_aggs, reading=["stored_at"]
    )
    marks = {
        "covered_until": new_watermark,
        "covered_before": watermark,
        "rows_at_mark": count_at_new_watermark,
    }
    return table.replace_partitions(summary, days, **marks)


def report_changes(table: Table, since_micros: int | None = None) -> DataFrame:
    """Return the stored report with a ``row_state`` showing whether all, some or none of a row's records are new.

    Records are new if stored after ``since_micros``, which defaults to the watermark before the latest refresh.
    """
    cutoff = table.marks["covered_before"] if since_micros is None else since_micros
    any_old, all_old = (
        unix_micros(name) <= lit(cutoff)
        for name in ("first_stored_at", "last_stored_at")
    )
    return table.read().withColumn(
        "row_state",
        when(all_old, "kept").when(any_old, "updated").otherwise("inserted"),
    )
