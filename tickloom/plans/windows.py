"""Queries that compute and maintain windowed trade aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import TimeSemantics
from tickloom.jobs.aggregates import compact_archive, merge_load, read_merged_windows
from tickloom.operators import windows
from tickloom.plans import clauses as sql
from tickloom.plans.defaults import ARCHIVE_CUTOFF, LOAD_DAY_END, LOAD_DAY_START
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def price_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored trades into the same 30-second arrival-time windows that the streaming job publishes."""
    return windows.price_aggregates(
        read_table(spark, data_dir, "trades"), clock=TimeSemantics.ARRIVAL
    )


PRICE_AGGREGATES_SQL = f"WITH {sql.ARRIVAL_WINDOWS_CTE} SELECT * FROM windows"


def event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into 30-second event-time windows, which are deterministic across replays."""
    return windows.price_aggregates(
        read_table(spark, data_dir, "trades"), clock=TimeSemantics.EVENT
    )


EVENT_TIME_WINDOWS_SQL = f"WITH {sql.EVENT_WINDOWS_CTE} SELECT * FROM windows"


def multi_size_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into event-time windows of ten seconds, five minutes, one hour and one day."""
    return windows.aggregate_prices_by_window_size(
        read_table(spark, data_dir, "trades"), sizes=(10, 300, 3600, 86400)
    )


MULTI_SIZE_WINDOWS_SQL = f"""
WITH {sql.VALID_TRADES_CTE}, sized AS (SELECT *, unnest([10, 300, 3600, 86400]) AS window_seconds FROM usable)
SELECT window_seconds, symbol, {sql.floor_to("trade_ms", "(window_seconds * 1000)")} AS bucket_ms, {sql.MEASURES}
FROM sized GROUP BY ALL"""


def late_trades_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival-time windows containing late or early trades, and the average price with and without them."""
    return windows.find_out_of_window_trades(read_table(spark, data_dir, "trades"))


LATE_TRADES_BY_ARRIVAL_SQL = f"""
WITH {sql.VALID_TRADES_CTE}, placed AS (SELECT *, {sql.floor_to(sql.ARRIVAL_MS, 30000)} AS bucket_ms FROM usable)
SELECT symbol, bucket_ms, count(*) AS trade_count,
    count(*) FILTER (trade_ms < bucket_ms) AS late_count,
    count(*) FILTER (trade_ms >= bucket_ms + 30000) AS early_count,
    max({sql.ARRIVAL_MS} - trade_ms) AS max_delay_ms, avg(price) AS avg_price,
    avg(price) FILTER (trade_ms BETWEEN bucket_ms AND bucket_ms + 29999) AS on_time_avg_price
FROM placed GROUP BY ALL HAVING late_count + early_count > 0"""


def late_trade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert event-time windows from three batches of trades split by arrival time, and return the final table."""
    trades = read_table(spark, data_dir, "trades")
    location = new_work_folder(spark, "merged-windows")
    arrived_at = col("arrived_at")
    merge_load(trades.filter(arrived_at < LOAD_DAY_START), "before", location)
    merge_load(
        trades.filter((arrived_at >= LOAD_DAY_START) & (arrived_at < LOAD_DAY_END)),
        "during",
        location,
    )
    return read_merged_windows(
        merge_load(trades.filter(arrived_at >= LOAD_DAY_END), "after", location)
    )


LATE_TRADE_UPSERT_SQL = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT symbol, {sql.floor_to("trade_ms", 30000)} AS bucket_ms, {sql.MEASURES},
    count(DISTINCT (arrived_at >= '{LOAD_DAY_START}', arrived_at >= '{LOAD_DAY_END}'))::INT AS load_count
FROM usable GROUP BY ALL"""


def archive_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into hourly rollups before the cutoff and one row per window from the cutoff onward."""
    archive = read_table(spark, data_dir, "window_archive")
    return (
        compact_archive(
            archive, new_work_folder(spark, "compacted-archive"), ARCHIVE_CUTOFF
        )
        .read()
        .drop("day")
    )


ARCHIVE_RETENTION_ROLLUP_SQL = f"""
WITH {sql.VALID_RECORDS_CTE}, sized AS (
    SELECT *, CASE WHEN bucket_ms < epoch_ms(TIMESTAMPTZ '{ARCHIVE_CUTOFF}') THEN 3600 ELSE 30 END AS window_seconds
    FROM records)
SELECT symbol, {sql.floor_to("s.bucket_ms", "(window_seconds * 1000)")} AS bucket_ms, window_seconds,
    min(window_start) AS window_start, max(window_end) AS window_end,
    sum(s.avg_price * s.trade_count) / sum(s.trade_count) AS avg_price, min(min_price) AS min_price,
    max(max_price) AS max_price, sum(total_volume) AS total_volume, sum(s.trade_count)::BIGINT AS trade_count
FROM sized s GROUP BY 1, 2, 3"""
