"""Queries that generate and analyze spike alerts from stored trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import TimeSemantics
from tickloom.jobs.aggregates import backfill_alerts, build_alerts
from tickloom.operators import alert_review, spikes
from tickloom.plans import clauses as sql
from tickloom.plans.defaults import LOAD_DAY_START
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live job's arrival-time alerts from stored trades."""
    return spikes.detect_trade_alerts(
        read_table(spark, data_dir, "trades"), clock=TimeSemantics.ARRIVAL
    ).drop("empty_windows")


ARRIVAL_ALERTS_SQL = f"WITH {sql.ARRIVAL_WINDOWS_CTE} SELECT {sql.ALERT_COLUMNS} FROM compared WHERE change_percent >= 2"


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes between consecutive event-time windows, with the number of empty windows between them."""
    return spikes.detect_trade_alerts(read_table(spark, data_dir, "trades"))


SPIKE_ALERTS_SQL = f"""
WITH {sql.EVENT_WINDOWS_CTE}
SELECT {sql.ALERT_COLUMNS}, (bucket_ms - prev_bucket_ms) // 30000 - 1 AS empty_windows
FROM compared WHERE change_percent >= 2"""


def alert_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all alerts, backfill one day with a 1 percent threshold, and return the table."""
    work_dir = new_work_folder(spark, "alerts")
    build_alerts(read_table(spark, data_dir, "trades"), work_dir)
    return (
        backfill_alerts(spark, work_dir, LOAD_DAY_START.date(), threshold_pct=1.0)
        .read()
        .drop("day")
    )


ALERT_DAY_BACKFILL_SQL = f"""
WITH {sql.ARRIVAL_WINDOWS_CTE}
SELECT {sql.ALERT_COLUMNS},
    CASE WHEN {sql.millis_to_date("bucket_ms")} = '{LOAD_DAY_START.date()}' THEN 1 ELSE 2 END::DOUBLE AS threshold_pct
FROM compared WHERE change_percent >= threshold_pct"""


def alert_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for every combination of four window sizes and five thresholds."""
    trades = read_table(spark, data_dir, "trades")
    return spikes.sweep_alert_settings(
        trades, sizes=(10, 20, 30, 60), thresholds=(0.5, 1, 2, 5, 10)
    )


ALERT_SETTING_SWEEP_SQL = f"""
WITH {sql.VALID_TRADES_CTE},
settings AS (
    SELECT *, unnest([0.5, 1, 2, 5, 10])::DOUBLE AS threshold_pct
    FROM (SELECT unnest([10, 20, 30, 60]) AS window_seconds)),
windows AS (
    SELECT window_seconds, symbol, {sql.floor_to(sql.ARRIVAL_MS, "(window_seconds * 1000)")} AS bucket_ms,
        avg(price) AS avg_price
    FROM (SELECT *, unnest([10, 20, 30, 60]) AS window_seconds FROM usable) GROUP BY ALL),
judged AS (
    SELECT *, {sql.CHANGE_PERCENT} >= threshold_pct AS alerts
    FROM settings LEFT JOIN (
        SELECT *, lag(avg_price) OVER (PARTITION BY window_seconds, symbol ORDER BY bucket_ms) AS prev_avg_price
        FROM windows) USING (window_seconds))
SELECT window_seconds, threshold_pct, count(symbol) AS window_count, count(*) FILTER (alerts) AS alert_count,
    count(DISTINCT symbol) FILTER (alerts) AS alerted_symbols, max(in_hour) AS peak_hour_alerts
FROM (SELECT *, count(*) FILTER (alerts) OVER hourly AS in_hour FROM judged
    WINDOW hourly AS (PARTITION BY window_seconds, threshold_pct, {sql.floor_to("bucket_ms", 3600000)}))
GROUP BY ALL"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's alerts into episodes."""
    return alert_review.sessionize_alerts(read_table(spark, data_dir, "trades"))


ALERT_EPISODES_SQL = f"""
WITH {sql.EVENT_WINDOWS_CTE},
alerts AS (
    SELECT *, bucket_ms - lag(bucket_ms) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS gap
    FROM compared WHERE change_percent >= 2),
chained AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS episode FROM alerts)
SELECT symbol, min(bucket_ms) AS first_bucket_ms, max(bucket_ms) AS last_bucket_ms, count(*) AS alert_count,
    count(*) FILTER (avg_price > prev_avg_price) AS rising_alerts, max(change_percent) AS peak_change_percent,
    arg_min(prev_avg_price, bucket_ms) AS price_before, arg_max(avg_price, bucket_ms) AS price_after
FROM chained GROUP BY symbol, episode"""


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each alert's price move held or reverted after 1, 5 and 30 minutes."""
    return alert_review.evaluate_follow_through(read_table(spark, data_dir, "trades"))


ALERT_FOLLOW_THROUGH_SQL = f"""
WITH {sql.EVENT_WINDOWS_CTE},
alerts AS (SELECT *, unnest([1, 5, 30]) AS horizon_minutes FROM compared WHERE change_percent >= 2),
followed AS (
    SELECT a.symbol, bucket_ms, horizon_minutes, prev_avg_price, avg_price AS curr_avg_price,
        count(record_id) AS later_trades, last(price ORDER BY trade_ms, record_id) AS later_price
    FROM alerts a LEFT JOIN usable t ON t.symbol = a.symbol
        AND trade_ms >= bucket_ms + 30000 AND trade_ms < bucket_ms + 30000 + horizon_minutes * 60000
    GROUP BY ALL)
SELECT *, CASE WHEN later_trades = 0 THEN 'no_trades'
    WHEN abs(later_price - curr_avg_price) < abs(later_price - prev_avg_price) THEN 'held'
    ELSE 'reverted' END AS outcome
FROM followed"""


def alert_top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trades by volume in each alerting window."""
    return alert_review.find_largest_trades(read_table(spark, data_dir, "trades"))


ALERT_TOP_TRADES_SQL = f"""
WITH {sql.EVENT_WINDOWS_CTE}
SELECT a.symbol, bucket_ms,
    row_number() OVER (PARTITION BY a.symbol, bucket_ms ORDER BY volume DESC, record_id)::INT AS size_rank,
    record_id, price, volume, CASE WHEN total_volume > 0 THEN volume / total_volume END AS volume_share
FROM compared a JOIN usable t ON t.symbol = a.symbol AND {sql.floor_to("trade_ms", 30000)} = bucket_ms
WHERE change_percent >= 2 QUALIFY size_rank <= 3"""


def market_wide_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute periods in which many symbols raise alerts."""
    return alert_review.find_market_wide_periods(read_table(spark, data_dir, "trades"))


MARKET_WIDE_SPIKES_SQL = f"""
WITH {sql.EVENT_WINDOWS_CTE}
SELECT {sql.floor_to("bucket_ms", 300000)} AS period_ms, count(DISTINCT symbol) AS active_symbols,
    count(DISTINCT symbol) FILTER (change_percent >= 2) AS alerting_symbols,
    count(DISTINCT symbol) FILTER (change_percent >= 2 AND avg_price > prev_avg_price) AS rising_symbols,
    count(DISTINCT symbol) FILTER (change_percent >= 2 AND avg_price < prev_avg_price) AS falling_symbols
FROM compared GROUP BY ALL HAVING alerting_symbols >= 3 AND alerting_symbols * 4 >= active_symbols"""
