"""Spike detection: alert when a window's average price differs from the previous window's by at least the threshold.

The previous window is the symbol's last non-empty one, regardless of its age or whether it alerted. Both increases and
decreases trigger alerts. A symbol's first window never alerts, nor does one that follows an average of zero. Batch and
streaming jobs look up the previous average differently but share the detection rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    TimeSemantics,
    floor_div,
    floor_to_multiple,
)
from tickloom.functions.columns import percent_change
from tickloom.operators.cleaning import RECORD_ORDER
from tickloom.operators.series import Series, previous, with_previous
from tickloom.operators.windows import aggregate_prices_by_window_size, price_aggregates
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings

ALERT_COLUMNS = (
    "symbol",
    "bucket_ms",
    "window_start",
    "prev_avg_price",
    "curr_avg_price",
    "change_percent",
)


def change_percent() -> Column:
    """Return the absolute percent change from ``prev_avg_price`` to ``avg_price``, or null if it is undefined."""
    return nanvl(F.abs(percent_change("prev_avg_price", "avg_price")), lit(None))


def is_spike(threshold_pct: float | Column) -> Column:
    """Return whether the percent change reaches the threshold, or null if the change is undefined."""
    return change_percent() >= threshold_pct


def filter_spikes(windows: DataFrame, threshold_pct: float | Column) -> DataFrame:
    """Keep the windows that trigger an alert, adding ``curr_avg_price`` and ``change_percent``."""
    derived_columns = {
        "curr_avg_price": col("avg_price"),
        "change_percent": change_percent(),
    }
    return windows.filter(is_spike(threshold_pct)).withColumns(derived_columns)


def with_previous_window(
    windows: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add the previous window's average price and bucket. Rows must be unique per key and bucket."""
    return with_previous(
        windows,
        keys,
        "bucket_ms",
        DAY,
        prev_avg_price="avg_price",
        prev_bucket_ms="bucket_ms",
    )


def with_previous_record_avg(records: DataFrame) -> DataFrame:
    """Add the previous record's average price to archived records. A window may have multiple records."""
    return (
        Series.of(records, ["symbol"], RECORD_ORDER)
        .fold(prev_avg_price=previous("avg_price"))
        .rows
    )


def detect_window_alerts(windows: DataFrame, threshold_pct: float) -> DataFrame:
    """Detect spikes in windowed price aggregates."""
    return filter_spikes(with_previous_window(windows), threshold_pct).select(
        *ALERT_COLUMNS
    )


def detect_trade_alerts(
    trades: DataFrame,
    settings: SpikeSettings = DEFAULT_SPIKES,
    clock: TimeSemantics = TimeSemantics.EVENT,
) -> DataFrame:
    """Detect spikes in trades, reporting the number of empty windows between each pair of compared windows."""
    windows = with_previous_window(
        price_aggregates(trades, settings.window_seconds, clock)
    )
    window_distance = floor_div("bucket_ms", settings.window_ms) - floor_div(
        "prev_bucket_ms", settings.window_ms
    )
    return filter_spikes(windows, settings.threshold_pct).select(
        *ALERT_COLUMNS, (window_distance - 1).alias("empty_windows")
    )


def sweep_alert_settings(
    trades: DataFrame, sizes: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Backtest every combination of window size and threshold on arrival time, counting the alerts for each.

    Each threshold is aggregated in its own column, so additional thresholds add no rows to any shuffle.
    """
    thresholds_by_column = {
        f"level_{index}": float(threshold)
        for index, threshold in enumerate(sorted(set(thresholds)))
    }
    windows = aggregate_prices_by_window_size(trades, sizes, TimeSemantics.ARRIVAL)
    hourly_counts = (
        with_previous_window(windows, ["window_seconds", "symbol"])
        .groupBy(
            "window_seconds",
            "symbol",
            floor_to_multiple("bucket_ms", HOUR).alias("hour_ms"),
        )
        .agg(
            count("*").alias("windows"),
            *(
                count_if(is_spike(pct)).alias(name)
                for name, pct in thresholds_by_column.items()
            ),
        )
    )
    subtotals = hourly_counts.groupingSets(
        [["window_seconds", "symbol"], ["window_seconds", "hour_ms"]],
        "window_seconds",
        "symbol",
        "hour_ms",
    ).agg(*(F.sum(name).alias(name) for name in ["windows", *thresholds_by_column]))
    # Include every window size so that sizes with no data still produce rows with zero counts.
    all_sizes = trades.sparkSession.tvf.explode(lit(list(sizes))).toDF("window_seconds")
    is_symbol_subtotal = col("symbol").isNotNull()
    is_hour_subtotal = col("hour_ms").isNotNull()

    def get_subtotal(name: str, in_grouping_set: Column) -> Column:
        return when(in_grouping_set, col(name)).otherwise(0)

    threshold_metrics = [
        struct(
            lit(pct).alias("threshold_pct"),
            F.sum(get_subtotal("windows", is_symbol_subtotal)).alias("window_count"),
            F.sum(get_subtotal(name, is_symbol_subtotal)).alias("alert_count"),
            count_if(get_subtotal(name, is_symbol_subtotal) > 0).alias(
                "alerted_symbols"
            ),
            F.max(get_subtotal(name, is_hour_subtotal)).alias("peak_hour_alerts"),
        )
        for name, pct in thresholds_by_column.items()
    ]
    return (
        subtotals.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(array(*threshold_metrics).alias("outcomes"))
        .select("window_seconds", inline("outcomes"))
    )
