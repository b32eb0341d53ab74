"""Close-to-close log returns and the volatility, index and beta derived from them.

An interval's close is the average price of its last record. Closes are partially aggregated before any shuffle, and
the result has at most one row per symbol and interval regardless of trading activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    lag,
    lit,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    floor_to_multiple,
    millis_to_utc_date,
)
from tickloom.operators.cleaning import (
    in_basket,
    sort_key_within_span,
    filter_positive_records,
)
from tickloom.operators.reuse import materialize
from tickloom.operators.series import Series, running_sum, with_previous

_HOURLY_BLOCK_MS = 256 * DAY


def compute_close_prices(archive: DataFrame, span_ms: int) -> DataFrame:
    """Compute ``close`` per symbol and non-empty interval. The ``span_ms`` output column is the interval start."""
    return (
        filter_positive_records(archive)
        .groupBy(floor_to_multiple("bucket_ms", span_ms).alias("span_ms"), "symbol")
        .agg(
            max_by(
                "avg_price", sort_key_within_span(archive, "bucket_ms", span_ms)
            ).alias("close")
        )
    )


def compute_hourly_returns(archive: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and ``hour_ms`` where both that hour and the previous one have a close.

    The lag window is partitioned by time block, so each block's last hour is replicated into the next block.
    """
    hour = col("span_ms")
    blocks = sequence(
        floor_div(hour, _HOURLY_BLOCK_MS), floor_div(hour + HOUR, _HOURLY_BLOCK_MS)
    )
    previous_row = lag(struct("span_ms", "close")).over(
        Window.partitionBy("symbol", "block").orderBy(hour)
    )
    return (
        compute_close_prices(archive, HOUR)
        .withColumn("block", explode(blocks))
        .withColumn("before", previous_row)
        .filter(col("before.span_ms") == hour - HOUR)
        .select(
            "symbol",
            hour.alias("hour_ms"),
            log(col("close") / col("before.close")).alias("log_return"),
        )
    )


def build_return_vectors(archive: DataFrame, min_returns: int) -> DataFrame:
    """Build time-ordered ``hours`` and ``returns`` arrays for each symbol with at least ``min_returns`` returns.

    Returns are hourly, so each array holds at most 8,784 entries per year of history.
    """
    return (
        compute_hourly_returns(archive)
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("hour_ms", "log_return"))).alias("history"))
        .filter(size("history") >= min_returns)
        .select(
            "symbol",
            col("history.hour_ms").alias("hours"),
            col("history.log_return").alias("returns"),
        )
    )


def compute_realized_volatility(
    archive: DataFrame, span_ms: int = 5 * MINUTE, trailing_days: int = 7
) -> DataFrame:
    """Compute daily realized volatility, downside volatility and trailing RMS realized volatility per symbol."""
    intraday_window = Window.partitionBy("symbol", "trade_day").orderBy("span_ms")
    trailing_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    log_return = col("log_return")
    return (
        compute_close_prices(archive, span_ms)
        .withColumn("trade_day", millis_to_utc_date("span_ms"))
        .withColumn(
            "log_return", log(col("close") / lag("close").over(intraday_window))
        )
        .filter(log_return.isNotNull())
        .groupBy("symbol", "trade_day")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            sqrt(
                F.sum(when(log_return < 0, log_return * log_return).otherwise(0.0))
            ).alias("downside_vol"),
        )
        .withColumn(
            "trailing_vol", sqrt(avg(col("realized_vol") ** 2).over(trailing_window))
        )
    )


def compute_basket_index(
    archive: DataFrame, instruments: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted basket index, rebalanced hourly.

    A member enters the index the hour after its first close. Its price carries forward through hours without trades,
    so only observed closes are needed and no cross join of members and hours is required.
    """
    member_closes = in_basket(compute_close_prices(archive, HOUR), instruments)
    hourly_stats = materialize(
        with_previous(
            member_closes, ["symbol"], "span_ms", _HOURLY_BLOCK_MS, last_close="close"
        )
        .groupBy(lit("basket").alias("index"), col("span_ms").alias("hour_ms"))
        .agg(
            count("*").cast("int").alias("traded_members"),
            count_if(col("last_close").isNull()).alias("joiners"),
            F.sum(col("close") / col("last_close")).alias("ratio_sum"),
        )
    )
    n_priced = col("members") - col("joiners")
    n_idle = col("members") - col("traded_members")
    log_return = when(
        n_priced > 0, log((coalesce("ratio_sum", lit(0.0)) + n_idle) / n_priced)
    ).otherwise(0.0)
    series = Series.of(hourly_stats, ["index"], ["hour_ms"]).fold(
        members=running_sum("joiners")
    )
    return series.fold(log_level=running_sum(log_return)).rows.select(
        "hour_ms",
        "traded_members",
        n_priced.cast("int").alias("priced_members"),
        (base_level * exp("log_level")).alias("index_level"),
    )


def compute_basket_betas(
    archive: DataFrame, instruments: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Fit an OLS regression of each symbol's hourly returns on the basket's mean return."""
    returns = materialize(compute_hourly_returns(archive))
    basket_returns = (
        in_basket(returns, instruments)
        .groupBy("hour_ms")
        .agg(avg("log_return").alias("basket_return"))
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    regr_cols = ("log_return", "basket_return")
    r_squared = try_divide(
        regr_sxy(*regr_cols) ** 2, regr_sxx(*regr_cols) * regr_syy(*regr_cols)
    )
    return (
        returns.join(basket_returns, "hour_ms")
        .groupBy("symbol")
        .agg(
            count("*").alias("shared_hours"),
            regr_intercept(*regr_cols).alias("alpha"),
            when(has_variance("basket_return"), regr_slope(*regr_cols)).alias("beta"),
            when(has_variance("log_return"), r_squared).alias("r_squared"),
        )
        .filter((col("shared_hours") >= min_hours) & col("beta").isNotNull())
    )
