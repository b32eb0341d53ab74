"""Approximate aggregations using bounded-size sketches that are built map-side and merged after the shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    substring_index,
    try_subtract,
    when,
    xxhash64,
)

from tickloom.functions.batches import coalesce_batches
from tickloom.functions.clock import (
    HOUR,
    TimeSemantics,
    floor_to_multiple,
    timestamp_to_utc_date,
)
from tickloom.functions.columns import ColumnOrName
from tickloom.operators.cleaning import (
    filter_positive_trades,
    filter_valid_trades,
    with_trade_day,
)
from tickloom.operators.reuse import materialize

# Sketch sizes, for rank errors of about 0.4 % (prices) and at most 0.1 % (delays) and counts within about 0.8 %.
_PRICE_SKETCH_SIZE = 800
_DELAY_ACCURACY = 2000
_DISTINCT_SKETCH_BITS = 14

_PRICE_QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}
_DELAY_QUANTILES = {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}


def build_price_sketches(trades: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of prices per symbol and UTC trade date."""
    return (
        with_trade_day(filter_valid_trades(trades))
        .groupBy("symbol", "trade_day")
        .agg(
            count("*").alias("trade_count"),
            kll_sketch_agg_double("price", _PRICE_SKETCH_SIZE).alias("sketch"),
        )
    )


def merged_price_sketches(sketches: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge the output of :func:`build_price_sketches` into one row per key."""
    return sketches.groupBy(*keys).agg(
        F.sum("trade_count").alias("trade_count"),
        kll_merge_agg_double("sketch", _PRICE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_price_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's daily and all-time (``all``) price quantiles from :func:`build_price_sketches`."""
    daily = sketches.select(
        "symbol",
        col("trade_day").cast("string").alias("period_label"),
        "trade_count",
        "sketch",
    )
    overall = merged_price_sketches(
        sketches, "symbol", lit("all").alias("period_label")
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(_PRICE_QUANTILES.values()))
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(_PRICE_QUANTILES)
    )
    return daily.union(overall).select(
        "symbol", "period_label", "trade_count", *quantile_columns
    )


def estimate_delay_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate median and tail trade-to-arrival latency per venue and arrival hour."""
    venue = when(
        col("symbol").contains(":"), substring_index("symbol", ":", 1)
    ).otherwise("")
    delay = try_subtract(TimeSemantics.ARRIVAL.millis, "trade_ms")
    estimates = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _DELAY_ACCURACY
    )

    def clamp(estimate: Column) -> Column:
        """Clamp to the observed range, since the sketch uses doubles and can round very large delays outside it."""
        return least(greatest(estimate, F.min(delay)), F.max(delay))

    return (
        trades.filter(col("symbol").isNotNull() & col("trade_ms").isNotNull())
        .groupBy(
            venue.alias("venue"),
            floor_to_multiple(TimeSemantics.ARRIVAL.millis, HOUR).alias("hour_ms"),
        )
        .agg(
            count("*").alias("trade_count"),
            F.max(delay).alias("max_delay_ms"),
            *(
                clamp(estimates[index]).alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def build_distinct_sketches(trades: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct trades and distinct prices per symbol and UTC arrival date."""
    price = col("price") + 0.0
    volume = col("volume") + 0.0
    return (
        filter_valid_trades(trades)
        .groupBy("symbol", timestamp_to_utc_date("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                xxhash64(price, volume, "trade_ms"), _DISTINCT_SKETCH_BITS
            ).alias("trades"),
            hll_sketch_agg(xxhash64(price), _DISTINCT_SKETCH_BITS).alias("prices"),
        )
    )


def merged_distinct_sketches(sketches: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge the output of :func:`build_distinct_sketches` into one row per key."""
    unions = (hll_union_agg(name).alias(name) for name in ("trades", "prices"))
    return sketches.groupBy(*keys).agg(F.sum("row_count").alias("row_count"), *unions)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct trade and price counts from :func:`build_distinct_sketches`."""
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("arrival_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sketch_columns = ("trades", "prices")
    return sketches.select(
        "symbol",
        "arrival_day",
        "row_count",
        *(
            hll_sketch_estimate(name).alias(f"distinct_{name}")
            for name in sketch_columns
        ),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ),
    )


def find_frequent_sizes(
    trades: DataFrame, share: float = 0.03, error: float = 0.005, min_trades: int = 100
) -> DataFrame:
    """Find each symbol's most frequent trade sizes (heavy hitters), a sign of automated trading.

    Each task counts one chunk at a time and emits only sizes whose share of the symbol's trades in that chunk exceeds
    ``error``. A size is therefore undercounted by at most ``error`` times the symbol's trade count, regardless of row
    order. Every size that reaches ``share`` is reported, and none below ``share - error``.
    """
    if not 0 <= error < share:
        raise ValueError(
            f"the error must be smaller than the share, got {error!r} and {share!r}"
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            size_counts = chunk.group_by(
                ["symbol", "volume"], use_threads=False
            ).aggregate([([], "count_all")])
            totals = chunk.group_by("symbol", use_threads=False).aggregate(
                [([], "count_all")]
            )
            symbol_totals = totals["count_all"].take(
                pc.index_in(size_counts["symbol"], totals["symbol"])
            )
            yield from size_counts.filter(
                pc.greater(size_counts["count_all"], pc.multiply(symbol_totals, error))
            ).to_batches()
            yield from totals.add_column(
                1, "volume", pa.nulls(len(totals), pa.float64())
            ).to_batches()

    counts = materialize(
        filter_positive_trades(trades)
        .select("symbol", "volume")
        .mapInArrow(
            compute_partial_counts, "symbol string, volume double, count_all bigint"
        )
        .groupBy("symbol", "volume")
        .agg(F.sum("count_all").alias("estimated_count"))
    )
    # The row with a null volume holds the symbol's total trade count.
    totals = counts.filter(col("volume").isNull()).select(
        "symbol", col("estimated_count").alias("symbol_trades")
    )
    return (
        counts.filter(col("volume").isNotNull())
        .join(totals.filter(col("symbol_trades") >= min_trades), "symbol")
        .filter(col("estimated_count") >= (share - error) * col("symbol_trades"))
        .select("symbol", "volume", "symbol_trades", "estimated_count")
    )
