"""Approximate queries computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.summaries import add_distinct_sketches, add_price_sketches
from tickloom.operators import sketches
from tickloom.sources.folders import new_work_folder
from tickloom.sources.tables import read_table


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a price sketch per symbol and day, and estimate daily and overall quantiles from the stored sketches."""
    table = add_price_sketches(
        read_table(spark, data_dir, "trades"),
        "all",
        new_work_folder(spark, "price-sketches"),
    )
    return sketches.estimate_price_quantiles(table.read())


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per symbol and day, and estimate daily and cumulative distinct counts of trades and prices."""
    table = add_distinct_sketches(
        read_table(spark, data_dir, "trades"),
        "all",
        new_work_folder(spark, "distinct-sketches"),
    )
    return sketches.estimate_distinct_counts(table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's median and tail latency per venue and hour."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "trades"))


def approx_frequent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade sizes that make up about 3 percent or more of a symbol's trades."""
    return sketches.find_frequent_sizes(read_table(spark, data_dir, "trades"))
