"""Queries that filter, validate or resample individual trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.intake import filter_bad_ticks, read_quarantined
from tickloom.operators import bars, clipping, lookback, quality
from tickloom.operators.cleaning import in_basket, filter_valid_trades
from tickloom.plans import clauses as sql
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def basket_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trades for symbols in the configured basket."""
    trades = filter_valid_trades(read_table(spark, data_dir, "trades")).drop(
        "arrived_at"
    )
    return in_basket(trades, read_table(spark, data_dir, "instruments"))


BASKET_TRADES_SQL = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT record_id, symbol, price, volume, trade_ms FROM usable JOIN instruments USING (symbol) WHERE in_basket"""


def trade_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested rows and symbols that fail each of five data quality checks, per day."""
    return quality.profile_data_quality(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


TRADE_QUALITY_PROFILE_SQL = f"""
WITH checked AS (
    SELECT {sql.millis_to_date(sql.ARRIVAL_MS)} AS arrival_day, symbol,
        unnest(['null_field', 'not_finite', 'not_positive', 'bad_clock', 'unlisted_symbol']) AS check_name,
        unnest([
            symbol IS NULL OR price IS NULL OR volume IS NULL OR trade_ms IS NULL,
            NOT isfinite(price) OR NOT isfinite(volume),
            isfinite(price) AND price <= 0 OR isfinite(volume) AND volume <= 0,
            abs(trade_ms::HUGEINT * 1000 - epoch_us(arrived_at)) > 86400000000,
            symbol IS NOT NULL AND listed IS NULL]) AS fails
    FROM trades LEFT JOIN (SELECT symbol, true AS listed FROM instruments) USING (symbol))
SELECT arrival_day, check_name, count(*) AS row_count, count(*) FILTER (fails) AS failed_rows,
    count(DISTINCT symbol) FILTER (fails) AS failed_symbols
FROM checked GROUP BY ALL"""


def bad_tick_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades with outlier prices and return the quarantined rows."""
    table = filter_bad_ticks(
        read_table(spark, data_dir, "trades"), new_work_folder(spark, "judged-trades")
    )
    return read_quarantined(table).select(
        "record_id", "symbol", "trade_ms", "price", "median_price", "deviation_percent"
    )


BAD_TICK_FILTER_SQL = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT record_id, symbol, trade_ms, price, median(price) OVER minute AS median_price,
    abs((price - median_price) / median_price * 100) AS deviation_percent
FROM usable WINDOW minute AS (PARTITION BY symbol, {sql.floor_to("trade_ms", 60000)})
QUALIFY count(*) OVER minute >= 5 AND median_price > 0 AND deviation_percent > 5"""


def winsorized_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean price per symbol, using sigma clipping to exclude outliers."""
    return clipping.compute_sigma_clipped_means(read_table(spark, data_dir, "trades"))


CLIPPED_MEAN_PRICES_SQL = f"""
WITH RECURSIVE {sql.VALID_TRADES_CTE}, clipping AS (
    SELECT symbol, {sql.floor_to("trade_ms", 3600000)} AS hour_ms, 0 AS passes, list(price) AS prices
    FROM usable GROUP BY 1, 2
    UNION ALL
    SELECT symbol, hour_ms, passes + 1, [p FOR p IN prices IF abs(p - m) <= 3 * s + 1e-9 * abs(m)] AS kept
    FROM (SELECT *, list_avg(prices) AS m, list_stddev_samp(prices) AS s FROM clipping WHERE len(prices) > 1)
    WHERE len(kept) < len(prices))
SELECT symbol, hour_ms, max(len(prices)) AS trade_count, min(len(prices)) AS kept_count, max(passes) AS rounds,
    arg_max(list_avg(prices), passes) AS clipped_mean
FROM clipping GROUP BY ALL"""


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles."""
    return bars.build_candles(read_table(spark, data_dir, "trades"))


OHLC_CANDLES_SQL = f"""
WITH {sql.POSITIVE_TRADES_CTE}
SELECT symbol, {sql.floor_to("trade_ms", 60000)} AS bucket_ms, first(price ORDER BY trade_ms, record_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY trade_ms, record_id) AS close_price,
    sum(volume) AS total_volume, count(*) AS trade_count, sum(price * volume) / sum(volume) AS vwap
FROM positive GROUP BY ALL"""


def forward_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to five-minute averages per symbol and day, forward-filling gaps."""
    return bars.resample_prices(read_table(spark, data_dir, "trades"))


FILLED_PRICE_GRID_SQL = f"""
WITH {sql.VALID_TRADES_CTE},
spans AS (
    SELECT symbol, {sql.floor_to("trade_ms", 300000)} AS span_ms, count(*) AS n, avg(price) AS avg_price
    FROM usable GROUP BY ALL),
grid AS (
    SELECT symbol, unnest(generate_series(min(span_ms), max(span_ms), 300000)) AS bucket_ms
    FROM spans GROUP BY symbol, {sql.floor_to("span_ms", 86400000)})
SELECT g.symbol, bucket_ms, CASE WHEN span_ms = bucket_ms THEN n ELSE 0 END AS trade_count, avg_price,
    ((bucket_ms - span_ms) // 300000)::INT AS stale_spans
FROM grid g ASOF JOIN spans s ON s.symbol = g.symbol AND bucket_ms >= span_ms"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's daily trades into 50 equal-volume bars."""
    return bars.build_equal_volume_bars(read_table(spark, data_dir, "trades"))


VOLUME_BARS_SQL = f"""
WITH {sql.DATED_TRADES_CTE},
sized AS (SELECT *, (volume::VARCHAR::DECIMAL(24, 8) * 100000000)::HUGEINT AS units FROM dated WHERE volume <= 1e15),
numbered AS (
    SELECT *, 50 * (sum(units) OVER (day ORDER BY trade_ms, record_id) - units) // sum(units) OVER day AS bar
    FROM sized WHERE units > 0 WINDOW day AS (PARTITION BY symbol, trade_day))
SELECT symbol, trade_day, bar::INT AS bar_no, min(trade_ms) AS window_start, max(trade_ms) AS window_end,
    first(price ORDER BY trade_ms, record_id) AS open_price, last(price ORDER BY trade_ms, record_id) AS close_price,
    sum(units) / 1e8 AS total_volume, count(*) AS trade_count
FROM numbered GROUP BY ALL"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the cumulative volume and VWAP for its symbol and day."""
    return bars.with_running_vwap(read_table(spark, data_dir, "trades"))


RUNNING_VWAP_SQL = f"""
WITH {sql.POSITIVE_TRADES_CTE}
SELECT record_id, symbol, trade_ms, price, row_number() OVER day AS trade_no, sum(volume) OVER day AS running_volume,
    sum(price * volume) OVER day / running_volume AS running_vwap
FROM positive WINDOW day AS (PARTITION BY symbol, {sql.floor_to("trade_ms", 86400000)} ORDER BY trade_ms, record_id)"""


def trade_level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced at least 2 percent from the symbol's low or high over the preceding 30 seconds."""
    return lookback.detect_fast_moves(read_table(spark, data_dir, "trades"))


TRADE_LEVEL_SPIKES_SQL = f"""
WITH {sql.POSITIVE_TRADES_CTE}
SELECT record_id, symbol, trade_ms, price, count(*) OVER lookback AS lookback_trades,
    min(price) OVER lookback AS low_price, max(price) OVER lookback AS high_price,
    greatest((price - low_price) / low_price * 100, (high_price - price) / high_price * 100) AS change_percent
FROM positive
WINDOW lookback AS (PARTITION BY symbol ORDER BY trade_ms RANGE BETWEEN 30000 PRECEDING AND 1 PRECEDING)
QUALIFY change_percent >= 2"""
