"""Trading signals computed from each symbol's archived windows."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import drift, indicators, smoothing
from tickloom.plans import clauses as sql
from tickloom.sources.tables import read_table


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose volume is at least five times the symbol's trailing median."""
    return indicators.detect_volume_surges(
        read_table(spark, data_dir, "window_archive")
    )


VOLUME_SURGES_SQL = f"""
WITH {sql.VALID_RECORDS_CTE}
SELECT record_id, symbol, bucket_ms, total_volume, median(total_volume) OVER recent AS baseline_volume,
    total_volume / baseline_volume AS surge_ratio
FROM records WINDOW recent AS ({sql.HISTORY_WINDOW_SPEC} ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 21 AND baseline_volume > 0 AND surge_ratio >= 5"""


def price_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose average price is more than three standard deviations from the symbol's trailing mean."""
    return indicators.detect_band_breakouts(
        read_table(spark, data_dir, "window_archive")
    )


PRICE_BAND_BREAKS_SQL = f"""
WITH {sql.POSITIVE_RECORDS_CTE}
SELECT record_id, symbol, bucket_ms, avg_price, avg(avg_price) OVER band AS band_mean,
    stddev_samp(avg_price) OVER band AS band_stddev, (avg_price - band_mean) / band_stddev AS z_score
FROM priced WINDOW band AS ({sql.HISTORY_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER band = 20 AND band_stddev > 1e-6 * band_mean AND abs(z_score) > 3"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers between each symbol's 5-window and 20-window moving averages."""
    return indicators.detect_crossovers(read_table(spark, data_dir, "window_archive"))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.POSITIVE_RECORDS_CTE},
averaged AS (
    SELECT *, avg(avg_price) OVER ({sql.HISTORY_WINDOW_SPEC} ROWS 4 PRECEDING) AS fast_avg,
        avg(avg_price) OVER ({sql.HISTORY_WINDOW_SPEC} ROWS 19 PRECEDING) AS slow_avg
    FROM priced QUALIFY row_number() OVER ({sql.HISTORY_WINDOW_SPEC}) >= 20)
SELECT record_id, symbol, bucket_ms, CASE WHEN fast_avg > slow_avg THEN 'up' ELSE 'down' END AS trend,
    fast_avg, slow_avg
FROM averaged WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg QUALIFY trend <> lag(trend) OVER ({sql.HISTORY_WINDOW_SPEC})"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp."""
    return indicators.compute_max_drawdowns(
        read_table(spark, data_dir, "window_archive")
    )


MAX_DRAWDOWN_SQL = f"""
WITH {sql.POSITIVE_RECORDS_CTE},
falls AS (
    SELECT *, max(avg_price) OVER ({sql.HISTORY_WINDOW_SPEC}) AS peak, (peak - avg_price) / peak * 100 AS fall,
        row_number() OVER ({sql.HISTORY_WINDOW_SPEC}) AS n
    FROM priced),
troughs AS (
    SELECT * FROM falls WHERE fall > 0 QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, n) = 1)
SELECT s.symbol, coalesce(t.fall, 0) AS drawdown_percent,
    (SELECT min(bucket_ms) FROM falls f WHERE f.symbol = t.symbol AND f.avg_price = t.peak) AS peak_ms,
    t.peak AS peak_price, t.bucket_ms AS trough_ms, t.avg_price AS trough_price,
    (SELECT min(bucket_ms) FROM falls f WHERE f.symbol = t.symbol AND f.n > t.n AND f.avg_price >= t.peak)
        AS recovered_ms
FROM (SELECT DISTINCT symbol FROM priced) s LEFT JOIN troughs t ON t.symbol = s.symbol"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted price and volatility for each archived window."""
    return smoothing.compute_ewma_volatility(
        read_table(spark, data_dir, "window_archive")
    )


def cusum_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect gradual price drift that reaches 5 percent without a single-window spike."""
    return drift.detect_drift(read_table(spark, data_dir, "window_archive"))
