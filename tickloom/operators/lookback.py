"""Detect fast price moves that window averages smooth out by comparing each trade with its lookback window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from tickloom.functions.clock import floor_div
from tickloom.functions.columns import percent_change
from tickloom.operators.cleaning import filter_positive_trades
from tickloom.operators.reuse import fits_broadcast, prepare_lookup_join, materialize
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings


def detect_fast_moves(
    trades: DataFrame, settings: SpikeSettings = DEFAULT_SPIKES
) -> DataFrame:
    """Return trades priced at least the threshold above their symbol's lookback low or below its lookback high.

    A sliding window frame would rescan the lookback for every trade. Instead, time is bucketed into cells of the
    lookback length, so each lookback is a suffix of the previous cell plus a prefix of the current one. This takes
    two running aggregates over at most one row per millisecond and cell. Only the milliseconds that contain a spike
    are joined back to their trades.
    """
    candidates = _prefilter_fast_move_trades(filter_positive_trades(trades), settings)
    in_cell = col("is_own")
    cell_window = Window.partitionBy("cell", "symbol")
    prefix = cell_window.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    suffix = cell_window.orderBy(desc("offset"), in_cell).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_partial_aggs(agg_func, name: str) -> list[Column]:
        value = col(name)
        return [
            agg_func(when(in_cell, value)).over(prefix),
            agg_func(when(~in_cell, value)).over(suffix),
        ]

    def max_change_pct(max_col: str, min_col: str) -> Column:
        low = col("low_price")
        high = col("high_price")
        return greatest(
            (col(max_col) - low) / low * 100, (high - col(min_col)) / high * 100
        )

    spike_lookbacks = (
        candidates.groupBy("trade_ms", "symbol")
        .agg(
            count("*").alias("trades"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "cell", floor_div("trade_ms", settings.window_ms) + (~in_cell).cast("int")
        )
        .withColumn("offset", pmod("trade_ms", lit(settings.window_ms)))
        .withColumns(
            {
                "lookback_trades": sum(
                    coalesce(part, lit(0))
                    for part in build_partial_aggs(F.sum, "trades")
                ),
                "low_price": least(*build_partial_aggs(F.min, "lowest")),
                "high_price": greatest(*build_partial_aggs(F.max, "highest")),
            }
        )
        .filter(
            in_cell & (max_change_pct("highest", "lowest") >= settings.threshold_pct)
        )
        .select("trade_ms", "symbol", "lookback_trades", "low_price", "high_price")
    )
    return (
        candidates.join(prepare_lookup_join(spike_lookbacks), ["trade_ms", "symbol"])
        .select(
            "record_id",
            "symbol",
            "trade_ms",
            "price",
            "lookback_trades",
            "low_price",
            "high_price",
        )
        .withColumn("change_percent", max_change_pct("price", "price"))
        .filter(col("change_percent") >= settings.threshold_pct)
    )


def _prefilter_fast_move_trades(
    trades: DataFrame, settings: SpikeSettings
) -> DataFrame:
    """Filter out trades that can neither be a fast move nor fall in the lookback of one.

    A fast move requires the price range across two adjacent cells to reach the threshold. Few cells usually qualify;
    if there are too many to broadcast, the trades are returned unfiltered.
    """
    cell = floor_div("trade_ms", settings.window_ms).alias("cell")
    min_max_aggs = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    candidate_cells = materialize(
        trades.groupBy(cell, "symbol")
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
        .withColumn("later_cell", explode(array("cell", col("cell") + 1)))
        .groupBy("later_cell", "symbol")
        .agg(*min_max_aggs)
        .filter(percent_change("lowest", "highest") >= settings.threshold_pct)
        .select(
            "symbol", explode(array(col("later_cell") - 1, "later_cell")).alias("cell")
        )
    )
    if not fits_broadcast(candidate_cells):
        return trades
    return (
        trades.select("*", cell)
        .join(broadcast(candidate_cells), ["cell", "symbol"], "left_semi")
        .drop("cell")
    )
