"""Technical indicators over each symbol's time-ordered archive records, spanning gaps and day boundaries."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickloom.operators.cleaning import (
    RECORD_ORDER,
    deduplicate_records,
    filter_positive_records,
    filter_valid_records,
)
from tickloom.operators.reuse import prepare_lookup_join
from tickloom.operators.series import Series, latest, running_max

# Key columns that identify a signal's source record.
RECORD_KEY = ["record_id", "symbol", "bucket_ms"]
RECORD_KEY_SCHEMA = "record_id bigint, symbol string, bucket_ms bigint"


def build_symbol_series(records: DataFrame, *columns: str) -> Series:
    """Build an ordered, deduplicated series of archive records per symbol with the given columns."""
    return Series.of(deduplicate_records(records, *columns), ["symbol"], RECORD_ORDER)


def detect_volume_surges(
    archive: DataFrame, lookback: int = 21, min_ratio: float = 5.0
) -> DataFrame:
    """Return records with at least ``min_ratio`` times the median volume of the preceding ``lookback`` records."""

    def add_recent_volumes(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "recent",
            collect_list("total_volume").over(window.rowsBetween(-lookback, -1)),
        )

    sorted_volumes = sort_array("recent")
    median = (
        get(sorted_volumes, (lookback - 1) // 2) / 2
        + get(sorted_volumes, lookback // 2) / 2
    )
    return (
        build_symbol_series(filter_valid_records(archive), "total_volume")
        .trailing(lookback, add_recent_volumes)
        .rows.filter(size("recent") == lookback)
        .select(*RECORD_KEY, "total_volume", median.alias("baseline_volume"))
        .withColumn(
            "surge_ratio",
            try_divide("total_volume", greatest("baseline_volume", lit(0.0))),
        )
        .filter(col("surge_ratio") >= min_ratio)
    )


def detect_band_breakouts(
    archive: DataFrame, lookback: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Return records priced over ``sigmas`` standard deviations from the mean of the preceding ``lookback`` records.

    Bands with a standard deviation of at most 1e-6 times the mean indicate a pegged price and are skipped.
    """

    def add_band_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(-lookback, -1)
        aggregates = {"band_size": count, "band_mean": avg, "band_stddev": stddev_samp}
        return df.withColumns(
            {
                name: agg_func("avg_price").over(frame)
                for name, agg_func in aggregates.items()
            }
        )

    z_score = try_divide(col("avg_price") - col("band_mean"), "band_stddev")
    return (
        build_symbol_series(filter_positive_records(archive), "avg_price")
        .trailing(lookback, add_band_stats)
        .rows.filter(
            (col("band_size") == lookback)
            & (col("band_stddev") > 1e-6 * col("band_mean"))
        )
        .filter(F.abs(z_score) > sigmas)
        .select(
            *RECORD_KEY,
            "avg_price",
            "band_mean",
            "band_stddev",
            z_score.alias("z_score"),
        )
    )


def detect_crossovers(archive: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return records where the ``fast``-period moving average of the price crosses the ``slow``-period one.

    Averages within a relative tolerance of 1e-9 have no trend, so rounding noise on a flat price triggers no signal.
    """
    if not 0 < fast < slow:
        raise ValueError(
            f"the fast average must be shorter than the slow one, got {fast} and {slow}"
        )

    def add_trend(df: DataFrame, window: WindowSpec) -> DataFrame:
        spread = col("fast_avg") - col("slow_avg")
        tolerance = 1e-9 * col("slow_avg")
        trend = (
            when(col("seen") < slow, None)
            .when(spread > tolerance, "up")
            .when(-spread > tolerance, "down")
        )
        averages = {
            "fast_avg": avg("avg_price").over(window.rowsBetween(1 - fast, 0)),
            "slow_avg": avg("avg_price").over(window.rowsBetween(1 - slow, 0)),
            "seen": row_number().over(window),
        }
        return df.withColumns(averages).withColumn("trend", trend)

    return (
        build_symbol_series(filter_positive_records(archive), "avg_price")
        .trailing(slow - 1, add_trend)
        .fold(trend_before=latest("trend"))
        .rows.filter(col("trend") != col("trend_before"))
        .select(*RECORD_KEY, "trend", "fast_avg", "slow_avg")
    )


def compute_max_drawdowns(archive: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times."""
    records = filter_positive_records(archive)
    price = col("avg_price")
    peak = col("peak_price")
    trough = struct(
        ((price - peak) / peak * 100).alias("fall"),
        col("bucket_ms").alias("trough_ms"),
        col("record_id").alias("trough_id"),
        price.alias("trough_price"),
        peak,
    )
    troughs = (
        build_symbol_series(records, "avg_price")
        .fold(peak_price=running_max("avg_price"))
        .rows.groupBy("symbol")
        .agg(F.min(trough).alias("trough"))
        .select("symbol", "trough.*")
    )
    bucket = col("bucket_ms")
    trough_ms = col("trough_ms")
    after_trough = (bucket > trough_ms) | (
        (bucket == trough_ms) & (col("record_id") > col("trough_id"))
    )
    drawdown_aggs = {
        "peak_ms": F.min(when(price == peak, bucket)),
        "peak_price": F.max(peak),
        "trough_ms": F.max(trough_ms),
        "trough_price": F.max("trough_price"),
        "recovered_ms": F.min(when(after_trough, bucket)),
    }
    return (
        records.join(prepare_lookup_join(troughs), "symbol")
        .filter(price >= peak)
        .groupBy("symbol")
        .agg(
            F.abs(F.min("fall")).alias("drawdown_percent"),
            *(
                when(F.min("fall") < 0, expr).alias(name)
                for name, expr in drawdown_aggs.items()
            ),
        )
    )
