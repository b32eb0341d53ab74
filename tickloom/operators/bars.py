"""Price series built from individual trades: OHLCV candles, resampled prices, volume bars and running VWAP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from tickloom.functions.clock import DAY, MINUTE, floor_div, floor_to_multiple
from tickloom.operators.cleaning import (
    TRADE_ORDER,
    sort_key_within_span,
    filter_positive_trades,
    with_trade_day,
)
from tickloom.operators.reuse import prepare_lookup_join, materialize
from tickloom.operators.series import Series, running_count, running_sum
from tickloom.operators.windows import price_aggregates
from tickloom.settings import window_millis

_MAX_VOLUME = 1e15
# Four digits below the maximum decimal precision, so that adding and multiplying sums never rounds them.
_VOLUME_SUM_TYPE = "decimal(34, 8)"


def build_candles(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Compute OHLCV and the volume-weighted average price (VWAP) per symbol and event-time bucket."""
    span_ms = window_millis(seconds)
    sort_key = sort_key_within_span(trades, "trade_ms", span_ms)
    return (
        filter_positive_trades(trades)
        .groupBy("symbol", floor_to_multiple("trade_ms", span_ms).alias("bucket_ms"))
        .agg(
            min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", sort_key).alias("close_price"),
            F.sum("volume").alias("total_volume"),
            count("*").alias("trade_count"),
            (F.sum(col("price") * col("volume")) / F.sum("volume")).alias("vwap"),
        )
    )


def resample_prices(trades: DataFrame, seconds: int = 300) -> DataFrame:
    """Resample average prices to a fixed interval between each symbol's first and last trade of a UTC day.

    Empty buckets are forward-filled, and ``stale_spans`` gives the age of the filled price in buckets.
    """
    buckets = price_aggregates(trades, seconds).withColumn(
        "span_no", floor_div("bucket_ms", window_millis(seconds))
    )
    day_window = Window.partitionBy("symbol", floor_div("bucket_ms", DAY)).orderBy(
        "span_no"
    )
    gap_length = coalesce(
        lead("span_no").over(day_window) - col("span_no") - 1, lit(0)
    ).cast("int")
    stale_spans = col("stale_spans")
    return (
        buckets.withColumn("empty_after", gap_length)
        .withColumn("stale_spans", explode(sequence(lit(0), "empty_after")))
        .select(
            "symbol",
            ((col("span_no") + stale_spans) * window_millis(seconds)).alias(
                "bucket_ms"
            ),
            when(stale_spans == 0, col("trade_count"))
            .otherwise(0)
            .alias("trade_count"),
            "avg_price",
            stale_spans,
        )
    )


def build_equal_volume_bars(trades: DataFrame, bars: int = 50) -> DataFrame:
    """Divide each symbol's UTC day into ``bars`` equal-volume bars. Trades are not split, so some bars may be empty.

    Most minutes fall entirely within one bar, so only trades in minutes that cross a bar boundary are sorted.
    Volumes are summed as decimals with scale 8, so bar assignment does not depend on summation order.
    """
    if not 0 < bars < 1000:
        raise ValueError(f"a day can have 1 to 999 bars, got {bars}")
    size = col("size")
    prior_volume = col("before")
    keys = ["minute", "symbol", "trade_day"]
    valid_trades = (
        with_trade_day(filter_positive_trades(trades))
        .filter(col("volume") <= _MAX_VOLUME)
        .withColumns(
            {
                "size": col("volume").try_cast("decimal(24, 8)"),
                "minute": floor_div("trade_ms", MINUTE),
            }
        )
        .filter((col("volume") > 1e-8) | (size > 0))
        .select(*keys, *TRADE_ORDER, "price", size)
    )
    sort_key = sort_key_within_span(trades, "trade_ms", MINUTE)
    agg_exprs = [
        F.min("trade_ms").alias("window_start"),
        F.max("trade_ms").alias("window_end"),
        min_by("price", sort_key).alias("open_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum(size).alias("size"),
        count("*").alias("trade_count"),
    ]

    def get_bar_index(volume_offset: Column) -> Column:
        return call_function(
            "div", volume_offset.cast(_VOLUME_SUM_TYPE) * bars, col("whole")
        ).cast("int")

    day_window = Window.partitionBy("symbol", "trade_day")
    cumulative_volume = (
        F.sum(size).over(day_window.orderBy("minute")).cast(_VOLUME_SUM_TYPE)
    )
    volume_cols = {
        "before": cumulative_volume - size,
        "whole": F.sum(size).over(day_window),
    }
    minutes = materialize(
        valid_trades.groupBy(keys).agg(*agg_exprs).withColumns(volume_cols)
    )
    is_split = (col("trade_count") > 1) & (
        get_bar_index(prior_volume) != get_bar_index(prior_volume + size)
    )
    boundary_trades = materialize(
        valid_trades.join(
            prepare_lookup_join(minutes.filter(is_split).select(*keys, *volume_cols)),
            keys,
        )
    )
    partial_bars = (
        Series.of(boundary_trades, keys, TRADE_ORDER)
        .fold(within_minute=running_sum(size))
        .rows.groupBy(
            *keys,
            get_bar_index(prior_volume + col("within_minute") - size).alias("bar_no"),
        )
        .agg(*agg_exprs)
    )
    unsplit_minutes = (
        minutes.filter(~is_split)
        .withColumn("bar_no", get_bar_index(prior_volume))
        .drop(*volume_cols)
    )
    return _merge_into_bars(partial_bars.unionByName(unsplit_minutes))


def _merge_into_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial aggregates into bars, assuming at most one input row per bar and minute."""
    return partial_bars.groupBy("symbol", "trade_day", "bar_no").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        min_by("open_price", "minute").alias("open_price"),
        max_by("close_price", "minute").alias("close_price"),
        F.sum("size").cast("double").alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
    )


def with_running_vwap(trades: DataFrame) -> DataFrame:
    """Add each trade's sequence number, cumulative volume and running VWAP within its symbol and UTC day."""
    dated_trades = filter_positive_trades(trades).withColumn(
        "day_no", floor_div("trade_ms", DAY)
    )
    running_totals = Series.of(dated_trades, ["symbol", "day_no"], TRADE_ORDER).fold(
        trade_no=running_count(),
        running_volume=running_sum("volume"),
        turnover=running_sum(col("price") * col("volume")),
    )
    vwap = (col("turnover") / col("running_volume")).alias("running_vwap")
    return running_totals.rows.select(
        "record_id", "symbol", "trade_ms", "price", "trade_no", "running_volume", vwap
    )
