"""Data quality checks for trades: row-level validation and price outlier detection."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    floor_div,
    floor_to_multiple,
    timestamp_to_utc_date,
)
from tickloom.functions.columns import is_finite, percent_change
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.operators.medians import with_median_price


def profile_data_quality(
    trades: DataFrame, instruments: DataFrame, max_skew_ms: int = DAY
) -> DataFrame:
    """Count failing rows and symbols per arrival day and check. A null value fails only ``null_field``."""
    numeric_cols = [col("price"), col("volume")]
    arrival_floor = unix_millis("arrived_at")
    arrival_ceiling = -floor_div(-unix_micros("arrived_at"), 1000)
    row_checks = {
        "null_field": [
            isnull(name) for name in ("symbol", "price", "volume", "trade_ms")
        ],
        "not_finite": [~is_finite(column) for column in numeric_cols],
        "not_positive": [is_finite(column) & (column <= 0) for column in numeric_cols],
        "bad_clock": [
            ~col("trade_ms").between(
                arrival_ceiling - max_skew_ms, arrival_floor + max_skew_ms
            )
        ],
    }
    is_unlisted = col("symbol").isNotNull() & col("is_listed").isNull()
    check_results = [
        struct(
            lit(name).alias("check_name"),
            F.sum("rows").alias("row_count"),
            F.sum(name).alias("failed_rows"),
            count(when(col(name) > 0, col("symbol"))).alias("failed_symbols"),
        )
        for name in [*row_checks, "unlisted_symbol"]
    ]
    return (
        trades.groupBy(
            timestamp_to_utc_date("arrived_at").alias("arrival_day"), "symbol"
        )
        .agg(
            count("*").alias("rows"),
            *(
                count_if(reduce(or_, conditions)).alias(name)
                for name, conditions in row_checks.items()
            ),
        )
        .join(
            instruments.select("symbol", lit(True).alias("is_listed")), "symbol", "left"
        )
        .withColumn("unlisted_symbol", when(is_unlisted, col("rows")).otherwise(0))
        .groupBy("arrival_day")
        .agg(array(*check_results).alias("outcomes"))
        .select("arrival_day", inline("outcomes"))
    )


def flag_bad_ticks(
    trades: DataFrame, max_deviation_pct: float = 5.0, min_trades: int = 5
) -> DataFrame:
    """Set ``is_bad_tick`` on valid trades that deviate too far from the median price for their symbol and minute.

    Trades are never flagged in minutes with fewer than ``min_trades`` trades or a non-positive median.
    """
    bucketed_trades = filter_valid_trades(trades).withColumn(
        "minute_ms", floor_to_multiple("trade_ms", MINUTE)
    )
    deviation = F.abs(percent_change("median_price", "price"))
    is_outlier = (
        (col("group_trades") >= min_trades)
        & (col("median_price") > 0)
        & (deviation > max_deviation_pct)
    )
    return with_median_price(bucketed_trades, ["minute_ms", "symbol"]).select(
        *trades.columns,
        "median_price",
        deviation.alias("deviation_percent"),
        is_outlier.alias("is_bad_tick"),
    )
