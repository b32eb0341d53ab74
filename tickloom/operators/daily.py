"""Daily reports over accumulated window aggregates. A window belongs to the UTC date of its bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_samp,
    unix_date,
    when,
)

from tickloom.functions.clock import DAY, HOUR, floor_div, millis_to_utc_date
from tickloom.functions.columns import ColumnOrName, percent_change
from tickloom.operators.cleaning import (
    deduplicate_records,
    sort_key_within_span,
    filter_positive_records,
    filter_valid_records,
)

_SUMMARY_COLUMNS = (
    "avg_price",
    "min_price",
    "max_price",
    "total_volume",
    "trade_count",
)


def summarize_archive(
    archive: DataFrame, *extra_aggs: Column, reading: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`summarize_daily` on valid, deduplicated records. ``reading`` lists columns ``extra_aggs`` need."""
    records = deduplicate_records(
        filter_valid_records(archive), *_SUMMARY_COLUMNS, *reading
    )
    return summarize_daily(
        records, *extra_aggs, order=sort_key_within_span(archive, "bucket_ms", DAY)
    )


def summarize_daily(
    windows: DataFrame, *extra_aggs: Column, order: ColumnOrName = "bucket_ms"
) -> DataFrame:
    """Compute volatility, price statistics, mover rank and any extra aggregates per symbol and day.

    ``volatility`` is the sample standard deviation of the window averages. ``avg_price`` weights them by trade
    count, which gives the mean trade price. ``move_percent`` is the change from the day's first average to its
    last, and ``mover_rank`` ranks the day's symbols by the absolute value of that change.
    """
    summary = windows.groupBy(
        "symbol", millis_to_utc_date("bucket_ms").alias("trade_day")
    ).agg(
        count("*").alias("record_count"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").alias("total_volume"),
        stddev_samp("avg_price").alias("volatility"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum(col("avg_price") * col("trade_count")) / F.sum("trade_count")).alias(
            "avg_price"
        ),
        percent_change(min_by("avg_price", order), max_by("avg_price", order)).alias(
            "move_percent"
        ),
        *extra_aggs,
    )
    return summary.withColumn("mover_rank", _rank_by_move("trade_day"))


def _rank_by_move(*keys: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(
            F.abs("move_percent").desc_nulls_last(), "symbol"
        )
    )


def find_top_movers(archive: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, with the number of consecutive days each has been on its list."""
    move_pct = col("move_percent")
    sort_key = sort_key_within_span(archive, "bucket_ms", DAY)
    top_movers = (
        filter_valid_records(archive)
        .groupBy(millis_to_utc_date("bucket_ms").alias("trade_day"), "symbol")
        .agg(
            min_by("avg_price", sort_key).alias("first_price"),
            max_by("avg_price", sort_key).alias("last_price"),
        )
        .withColumn("move_percent", percent_change("first_price", "last_price"))
        .filter(move_pct != 0)
        .withColumn("side", when(move_pct > 0, "gainer").otherwise("loser"))
        .withColumn("side_rank", _rank_by_move("trade_day", "side"))
        .filter(col("side_rank") <= top_n)
    )
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "side").orderBy("trade_day")
    )
    streak = F.row_number().over(
        Window.partitionBy("symbol", "side", "streak").orderBy("trade_day")
    )
    return top_movers.withColumn("streak", unix_date("trade_day") - row_number).select(
        "trade_day",
        "side",
        "side_rank",
        "symbol",
        "first_price",
        "last_price",
        move_pct,
        streak.alias("streak_days"),
    )


def compute_intraday_profile(archive: DataFrame) -> DataFrame:
    """Compute trading activity and average price range per symbol and UTC hour of the day."""
    range_percent = (col("max_price") - col("min_price")) / col("avg_price") * 100
    sum_exprs = [F.sum(name).alias(name) for name in ("trade_count", "total_volume")]
    mean_range = F.sum("range_sum") / F.sum("records")
    trade_share = col("trade_count") / F.sum("trade_count").over(
        Window.partitionBy("symbol")
    )
    return (
        deduplicate_records(filter_positive_records(archive), *_SUMMARY_COLUMNS)
        .groupBy("symbol", floor_div("bucket_ms", HOUR).alias("hour_no"))
        .agg(
            *sum_exprs,
            F.sum(range_percent).alias("range_sum"),
            count("*").alias("records"),
        )
        .groupBy("symbol", pmod("hour_no", lit(24)).cast("int").alias("utc_hour"))
        .agg(
            count("*").alias("active_days"),
            *sum_exprs,
            mean_range.alias("avg_range_percent"),
        )
        .withColumn("trade_share", trade_share)
        .select(
            "symbol",
            "utc_hour",
            "active_days",
            "trade_count",
            "total_volume",
            "trade_share",
            "avg_range_percent",
        )
    )
