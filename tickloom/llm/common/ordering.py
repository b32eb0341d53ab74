"""Global sort with a running total, where each task processes at most one key range."""

import itertools
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from tickloom.operators.reuse import shuffle_partitions


def with_token_positions(df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Range-sort materialized rows by a bigint ``key`` and add ``position``, the sum of ``n_tokens`` over preceding rows.

    Range bounds and totals (one row per shuffle partition) are computed from ``key`` and ``n_tokens`` alone, so the
    other columns are shuffled only once. The output partitions are in key order.
    """
    token_counts = df.select(key, "n_tokens").repartitionByRange(
        shuffle_partitions(df), key
    )
    partition_stats = token_counts.groupBy(spark_partition_id()).agg(
        F.min(key).alias("least"), F.sum("n_tokens").alias("tokens")
    )
    ranges = sorted(partition_stats.select("least", "tokens").collect())
    range_offsets = _array_literal(
        itertools.accumulate((row.tokens for row in ranges), initial=0)
    )

    bucketed = df.withColumn(
        "key_range", _bisect([row.least for row in ranges[1:]], col(key))
    )
    running_window = (
        Window.partitionBy("key_range")
        .orderBy(key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        get(range_offsets, "key_range")
        + F.sum("n_tokens").over(running_window)
        - col("n_tokens")
    )
    return (
        bucketed.repartitionById(len(ranges) or 1, "key_range")
        .withColumn("position", position)
        .drop("key_range")
    )


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array from a single JSON literal; calling ``lit`` on a list would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def _bisect(bounds: list[int], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    steps = _array_literal(
        1 << power for power in reversed(range(len(bounds).bit_length()))
    ).cast("array<int>")
    bounds_array = _array_literal(bounds)
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) <= key, low + step
        ).otherwise(low),
    )
