"""Queries over wire-format topic records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tickloom.jobs.exports import export_outputs, export_trades
from tickloom.jobs.intake import read_accepted, land_trades
from tickloom.jobs.migration import migrate_trades
from tickloom.operators import topic_audit
from tickloom.operators.cleaning import filter_valid_records
from tickloom.operators.daily import summarize_daily
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    decode_published_windows,
    record_columns,
)
from tickloom.plans.defaults import LOAD_DAY_END, LOAD_DAY_START, TRADE_SCHEMA_VERSION
from tickloom.schemas import AGGREGATES_TOPIC, TRADES_TOPIC
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import load_registry, read_table


def trade_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trades topic in two batches that overlap by a day, and return the decoded, deduplicated records."""
    trade_log = read_table(spark, data_dir, "trade_log")
    registry = load_registry(spark, data_dir)
    location = new_work_folder(spark, "landed-trades")
    land_trades(trade_log.filter(col("arrived_at") < LOAD_DAY_END), registry, location)
    table = land_trades(
        trade_log.filter(col("arrived_at") >= LOAD_DAY_START), registry, location
    )
    return read_accepted(table).select(
        *POSITION_COLUMNS, "schema_id", *record_columns(TRADES_TOPIC), "arrived_at"
    )


def frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in the trades topic by day, schema version and decoding error type."""
    return topic_audit.count_frames(
        read_table(spark, data_dir, "trade_log"), load_registry(spark, data_dir)
    )


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that trade records are keyed by symbol and measure partition skew."""
    return topic_audit.audit_partition_keys(
        read_table(spark, data_dir, "trade_log"), load_registry(spark, data_dir)
    )


def schema_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trade records that each registered schema version can and cannot read."""
    return topic_audit.assess_schema_compatibility(
        read_table(spark, data_dir, "trade_log"), load_registry(spark, data_dir)
    )


def published_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile alerts against the published aggregates and return missing or unexpected alerts."""
    return topic_audit.reconcile_alerts(
        read_table(spark, data_dir, "output_log"), load_registry(spark, data_dir)
    )


def topic_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report directly from records retained in the aggregates topic, without a landing table."""
    output_log = read_table(spark, data_dir, "output_log")
    registry = load_registry(spark, data_dir)
    return summarize_daily(
        filter_valid_records(
            decode_published_windows(output_log, registry, AGGREGATES_TOPIC)
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous offset ranges for all three topics, with counts of missing and duplicate records."""
    trades = read_table(spark, data_dir, "trade_log").select(
        lit(TRADES_TOPIC).alias("topic"), *POSITION_COLUMNS
    )
    return topic_audit.find_offset_runs(
        trades.union(
            read_table(spark, data_dir, "output_log").select("topic", *POSITION_COLUMNS)
        )
    )


TOPIC_OFFSET_GAPS_SQL = """
WITH offsets AS (
    SELECT topic, partition_id, log_offset, count(*) AS deliveries,
        log_offset - row_number() OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS run
    FROM (SELECT topic, partition_id, log_offset FROM output_log
        UNION ALL SELECT 'trades', partition_id, log_offset FROM trade_log)
    GROUP BY topic, partition_id, log_offset),
runs AS (
    SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
        sum(deliveries - 1)::BIGINT AS repeated_rows
    FROM offsets GROUP BY topic, partition_id, run)
SELECT *,
    lead(first_offset) OVER (PARTITION BY topic, partition_id ORDER BY first_offset) - last_offset - 1 AS missing_after
FROM runs"""


def topic_retention_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the peak two-hour byte count per partition and day with the partition's 256 MB retention limit."""
    key_size, value_size = (
        coalesce(length(f"record_{field}"), lit(0)) for field in ("key", "value")
    )
    trades, outputs = (
        read_table(spark, data_dir, name) for name in ("trade_log", "output_log")
    )
    records = trades.select(
        lit(TRADES_TOPIC), *POSITION_COLUMNS, "arrived_at", key_size + value_size
    )
    records = records.union(
        outputs.select("topic", *POSITION_COLUMNS, "emitted_at", value_size)
    )
    return topic_audit.compute_retention_headroom(
        records.toDF("topic", *POSITION_COLUMNS, "at", "size")
    )


TOPIC_RETENTION_HEADROOM_SQL = """
WITH records AS (
    SELECT topic, partition_id, log_offset, emitted_at AS t, coalesce(octet_length(record_value), 0) AS size
    FROM output_log
    UNION SELECT 'trades', partition_id, log_offset, arrived_at,
        coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0) FROM trade_log),
loads AS (
    SELECT *, t::DATE AS log_day, sum(size) OVER (
        PARTITION BY topic, partition_id ORDER BY epoch_us(t) RANGE 7199999999 PRECEDING)::BIGINT AS held
    FROM records)
SELECT topic, partition_id, log_day, count(*) AS record_count, sum(size)::BIGINT AS byte_count, max(held) AS peak_bytes,
    first(t ORDER BY held DESC, t) AS peak_at, 268435456 - max(held) AS headroom_bytes
FROM loads GROUP BY ALL"""


def trade_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the trades topic to a single schema version and return the migrated records."""
    trade_log = read_table(spark, data_dir, "trade_log")
    registry = load_registry(spark, data_dir)
    return read_accepted(
        migrate_trades(
            trade_log,
            registry,
            TRADE_SCHEMA_VERSION,
            new_work_folder(spark, "migrated-topic"),
        )
    ).drop("reason")


def trade_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored trades to a topic with eight partitions and return its records."""
    table = export_trades(
        read_table(spark, data_dir, "trades"), new_work_folder(spark, "trades-topic")
    )
    partition_id = col("partition_id").cast("int")
    return table.read().select(
        "record_id", partition_id, "log_offset", "record_key", "record_value"
    )


def output_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived aggregates and their alerts, and return the records of both topics."""
    tables = export_outputs(
        read_table(spark, data_dir, "window_archive"),
        new_work_folder(spark, "output-topics"),
    )
    topic_dfs = (
        table.read().select(lit(topic).alias("topic"), "*")
        for topic, table in tables.items()
    )
    return reduce(DataFrame.union, topic_dfs)
