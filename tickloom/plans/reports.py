"""Daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import epoch_micros
from tickloom.jobs.reports import (
    refresh_daily_report,
    report_changes,
    write_daily_report,
)
from tickloom.operators import daily, returns, trade_stats
from tickloom.plans import clauses as sql
from tickloom.plans.defaults import ARCHIVE_CUTOFF
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table

_DAYS = f"""{sql.VALID_RECORDS_CTE}, days AS (
    SELECT symbol, trade_day, count(*) AS record_count, sum(r.trade_count)::BIGINT AS trade_count,
        sum(total_volume) AS total_volume, stddev_samp(r.avg_price) AS volatility, min(min_price) AS min_price,
        max(max_price) AS max_price, sum(r.avg_price * r.trade_count) / sum(r.trade_count) AS avg_price,
        first(r.avg_price ORDER BY bucket_ms, record_id) AS first_price,
        last(r.avg_price ORDER BY bucket_ms, record_id) AS last_price,
        (last_price - first_price) / nullif(first_price, 0) * 100 AS move_percent,
        count(*) FILTER (stored_at >= '{ARCHIVE_CUTOFF}') AS new_records
    FROM records r GROUP BY 1, 2)"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily volatility, prices and mover rank per symbol to CSV, print the top rows, and return the report."""
    return write_daily_report(
        read_table(spark, data_dir, "window_archive"),
        new_work_folder(spark, "daily-report"),
    ).read()


DAILY_REPORT_SQL = f"""
WITH {_DAYS} SELECT * EXCLUDE (first_price, last_price, new_records), {sql.MOVER_RANK} AS mover_rank FROM days"""


def daily_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as of the cutoff, refresh it incrementally, and return each row with its change status."""
    archive = read_table(spark, data_dir, "window_archive")
    location = new_work_folder(spark, "stored-report")
    refresh_daily_report(archive.filter(col("stored_at") < ARCHIVE_CUTOFF), location)
    changes = report_changes(
        refresh_daily_report(archive, location),
        since_micros=epoch_micros(ARCHIVE_CUTOFF) - 1,
    )
    metric_columns = [
        "volatility",
        "min_price",
        "max_price",
        "avg_price",
        "move_percent",
        "mover_rank",
    ]
    return changes.select("symbol", "trade_day", *metric_columns, "row_state")


DAILY_REPORT_REFRESH_SQL = f"""
WITH {_DAYS}
SELECT symbol, trade_day, volatility, min_price, max_price, avg_price, move_percent, {sql.MOVER_RANK} AS mover_rank,
    CASE new_records WHEN 0 THEN 'kept' WHEN record_count THEN 'inserted' ELSE 'updated' END AS row_state
FROM days"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers, with their consecutive-day streaks."""
    return daily.find_top_movers(read_table(spark, data_dir, "window_archive"))


TOP_MOVERS_SQL = f"""
WITH {_DAYS}, listed AS (
    SELECT trade_day, CASE WHEN move_percent > 0 THEN 'gainer' ELSE 'loser' END AS side,
        row_number() OVER (PARTITION BY trade_day, side ORDER BY abs(move_percent) DESC, symbol)::INT AS side_rank,
        symbol, first_price, last_price, move_percent
    FROM days WHERE move_percent <> 0 QUALIFY side_rank <= 5)
SELECT * EXCLUDE (run), row_number() OVER (PARTITION BY symbol, side, run ORDER BY trade_day)::INT AS streak_days
FROM (SELECT *, trade_day - row_number() OVER (PARTITION BY symbol, side ORDER BY trade_day)::INT AS run FROM listed)"""


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's trading activity and price range by UTC hour of day."""
    return daily.compute_intraday_profile(read_table(spark, data_dir, "window_archive"))


INTRADAY_PROFILE_SQL = f"""
WITH {sql.POSITIVE_RECORDS_CTE}
SELECT symbol, hour(epoch_ms(bucket_ms))::INT AS utc_hour, count(DISTINCT trade_day) AS active_days,
    sum(p.trade_count)::BIGINT AS trade_count, sum(total_volume) AS total_volume,
    sum(p.trade_count) / sum(sum(p.trade_count)) OVER (PARTITION BY symbol) AS trade_share,
    avg((max_price - min_price) / avg_price * 100) AS avg_range_percent
FROM priced p GROUP BY 1, 2"""


def daily_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics from individual trades, including median price, VWAP and TWAP."""
    return trade_stats.compute_daily_statistics(read_table(spark, data_dir, "trades"))


DAILY_TRADE_STATS_SQL = f"""
WITH {sql.DATED_TRADES_CTE}, held AS (
    SELECT *, coalesce(lead(trade_ms) OVER (PARTITION BY symbol, trade_day ORDER BY trade_ms, record_id),
        {sql.floor_to("trade_ms", 86400000)} + 86400000) - trade_ms AS held_ms
    FROM dated)
SELECT symbol, trade_day, count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS avg_price, median(price) AS median_price, stddev_samp(price) AS volatility,
    sum(price * volume) / sum(volume) AS vwap, sum(price * held_ms) / sum(held_ms) AS twap
FROM held GROUP BY ALL"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day realized volatility from five-minute returns."""
    return returns.compute_realized_volatility(
        read_table(spark, data_dir, "window_archive")
    )


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.POSITIVE_RECORDS_CTE},
closes AS (
    SELECT symbol, trade_day, {sql.floor_to("bucket_ms", 300000)} AS span_ms,
        last(avg_price ORDER BY bucket_ms, record_id) AS price
    FROM priced GROUP BY ALL),
steps AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_day ORDER BY span_ms)) AS r FROM closes)
SELECT symbol, trade_day, count(*) AS return_count, sqrt(sum(r * r)) AS realized_vol,
    sqrt(sum(least(r, 0) ** 2)) AS downside_vol,
    sqrt(avg(sum(r * r)) OVER (PARTITION BY symbol ORDER BY trade_day RANGE INTERVAL 6 DAYS PRECEDING)) AS trailing_vol
FROM steps WHERE r IS NOT NULL GROUP BY symbol, trade_day"""
