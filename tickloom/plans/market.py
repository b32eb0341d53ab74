"""Cross-symbol, cross-venue and cross-asset queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, returns, similarity, valuation
from tickloom.plans import clauses as sql
from tickloom.plans.defaults import CASH_ASSET
from tickloom.sources.tables import read_table

_PAIRS = f"""{sql.HOURLY_RETURNS_CTE}, pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
        CASE WHEN max(a.r) - min(a.r) >= 1e-12 AND max(b.r) - min(b.r) >= 1e-12 THEN corr(a.r, b.r) END AS correlation
    FROM hourly a JOIN hourly b ON a.hour_ms = b.hour_ms AND a.symbol < b.symbol GROUP BY ALL)"""


def _read_with_instruments(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, name), read_table(spark, data_dir, "instruments")


def cross_venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-venue price spread for each trading pair and 30-second window."""
    return valuation.compute_venue_spreads(
        *_read_with_instruments(spark, data_dir, "trades")
    )


CROSS_VENUE_SPREADS_SQL = f"""
WITH {sql.POSITIVE_TRADES_CTE}, quotes AS (
    SELECT base_asset, quote_asset, {sql.floor_to("trade_ms", 30000)} AS bucket_ms, venue,
        last(price ORDER BY trade_ms, record_id) AS price
    FROM positive JOIN instruments USING (symbol)
    WHERE venue IS NOT NULL AND base_asset IS NOT NULL AND quote_asset IS NOT NULL GROUP BY ALL)
SELECT base_asset, quote_asset, bucket_ms, count(*) AS venue_count,
    first(venue ORDER BY price, venue) AS low_venue, min(price) AS low_price,
    first(venue ORDER BY price DESC, venue) AS high_venue, max(price) AS high_price,
    (high_price - low_price) / low_price * 100 AS spread_percent
FROM quotes GROUP BY 1, 2, 3 HAVING venue_count > 1"""


def cash_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover per symbol, converted to the cash asset at the rate as of each trade."""
    return valuation.cash_turnover(
        *_read_with_instruments(spark, data_dir, "trades"), CASH_ASSET
    )


CASH_TURNOVER_SQL = f"""
WITH {sql.DATED_TRADES_CTE},
listed AS (SELECT * FROM dated LEFT JOIN instruments USING (symbol)),
rates AS (
    SELECT base_asset AS asset, trade_ms AS rate_ms, arg_max(price, record_id) AS rate
    FROM listed WHERE quote_asset = '{CASH_ASSET}' AND base_asset IS NOT NULL GROUP BY ALL),
valued AS (
    SELECT symbol, trade_day, price * volume
        * CASE WHEN quote_asset = '{CASH_ASSET}' THEN 1 WHEN trade_ms - rate_ms <= 3600000 THEN rate END AS cash
    FROM listed ASOF LEFT JOIN rates ON asset = quote_asset AND trade_ms >= rate_ms)
SELECT symbol, trade_day, count(*) AS trade_count, count(*) - count(cash) AS unpriced_trades, sum(cash) AS cash_turnover
FROM valued GROUP BY ALL"""


def asset_cash_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded asset's daily cash price using the shortest conversion path of trading pairs."""
    return valuation.compute_asset_prices(
        *_read_with_instruments(spark, data_dir, "trades"), CASH_ASSET
    )


def basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted hourly index for the configured basket."""
    return returns.compute_basket_index(
        *_read_with_instruments(spark, data_dir, "window_archive")
    )


BASKET_INDEX_SQL = f"""
WITH {sql.HOURLY_CLOSES_CTE},
members AS (SELECT closes.* FROM closes JOIN instruments USING (symbol) WHERE in_basket),
grid AS (
    SELECT hour_ms, unnest((SELECT list(DISTINCT symbol) FROM members)) AS symbol
    FROM (SELECT DISTINCT hour_ms FROM members)),
carried AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour_ms) AS held
    FROM grid LEFT JOIN members USING (hour_ms, symbol)),
hours AS (
    SELECT hour_ms, count(price)::INT AS traded_members, count(ratio)::INT AS priced_members, avg(ratio) AS growth
    FROM (SELECT *, held / lag(held) OVER (PARTITION BY symbol ORDER BY hour_ms) AS ratio FROM carried) GROUP BY ALL)
SELECT * EXCLUDE (growth), 100 * product(coalesce(growth, 1)) OVER (ORDER BY hour_ms) AS index_level FROM hours"""


def basket_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the basket from hourly returns."""
    return returns.compute_basket_betas(
        *_read_with_instruments(spark, data_dir, "window_archive")
    )


BASKET_BETA_SQL = f"""
WITH {sql.HOURLY_RETURNS_CTE},
basket AS (SELECT hour_ms, avg(r) AS b FROM hourly JOIN instruments USING (symbol) WHERE in_basket GROUP BY ALL)
SELECT symbol, count(*) AS shared_hours, regr_intercept(r, b) AS alpha, regr_slope(r, b) AS beta,
    CASE WHEN min(r) < max(r) THEN regr_r2(r, b) END AS r_squared
FROM hourly JOIN basket USING (hour_ms) GROUP BY ALL HAVING shared_hours >= 12 AND min(b) < max(b)"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly return correlations for symbol pairs with at least 12 overlapping hours."""
    return correlation.compute_pairwise_correlations(
        read_table(spark, data_dir, "window_archive")
    )


RETURN_CORRELATIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs WHERE shared_hours >= 12"


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.find_comovement_groups(
        read_table(spark, data_dir, "window_archive")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM pairs WHERE shared_hours >= 36 AND correlation >= 0.6),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM priced
    UNION SELECT symbol, other FROM reach JOIN links ON one = reached)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE one = symbol) AS link_count
FROM reach GROUP BY symbol"""


def similar_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and day, find the five most similar intraday patterns across all symbols and days."""
    return similarity.find_similar_days(read_table(spark, data_dir, "window_archive"))
