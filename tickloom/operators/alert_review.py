"""Post-hoc alert analysis: clustering, contributing trades and price follow-through.

Windows use event time, so the results do not depend on how the trades were delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_add,
    when,
)

from tickloom.functions.clock import MINUTE, TimeSemantics, floor_to_multiple
from tickloom.operators.cleaning import sort_key_within_span, filter_valid_trades
from tickloom.operators.reuse import fits_broadcast, materialize
from tickloom.operators.series import Series, previous, running_max
from tickloom.operators.spikes import (
    with_previous_window,
    is_spike,
    filter_spikes,
    detect_window_alerts,
)
from tickloom.operators.windows import (
    measures_from_totals,
    price_aggregates,
    compute_window_totals,
)
from tickloom.settings import DEFAULT_SPIKES, SpikeSettings

_WINDOW_KEY = ["bucket_ms", "symbol"]


def sessionize_alerts(
    trades: DataFrame,
    settings: SpikeSettings = DEFAULT_SPIKES,
    gap_ms: int = 5 * MINUTE,
) -> DataFrame:
    """Group each symbol's alerts at most ``gap_ms`` apart into sessions, so a volatile period is one incident."""
    alerts = materialize(
        detect_window_alerts(
            price_aggregates(trades, settings.window_seconds), settings.threshold_pct
        )
    )
    is_same_session = col("bucket_ms") - gap_ms <= col("last_alert_ms")
    return (
        Series.of(alerts, ["symbol"], ["bucket_ms"])
        .fold(last_alert_ms=previous("bucket_ms"))
        .fold(
            first_bucket_ms=running_max(
                when(is_same_session, None).otherwise(col("bucket_ms"))
            )
        )
        .rows.groupBy("symbol", "first_bucket_ms")
        .agg(
            F.max("bucket_ms").alias("last_bucket_ms"),
            count("*").alias("alert_count"),
            count_if(col("curr_avg_price") > col("prev_avg_price")).alias(
                "rising_alerts"
            ),
            F.max("change_percent").alias("peak_change_percent"),
            min_by("prev_avg_price", "bucket_ms").alias("price_before"),
            max_by("curr_avg_price", "bucket_ms").alias("price_after"),
        )
    )


def evaluate_follow_through(
    trades: DataFrame,
    settings: SpikeSettings = DEFAULT_SPIKES,
    horizons: Sequence[int] = (1, 5, 30),
) -> DataFrame:
    """Classify each alert as held or reverted, using the last price within each horizon (minutes after its window).

    Horizons are multiples of the window size, so window totals can replace raw trades. The range join is binned:
    each alert joins the two blocks its longest horizon can overlap, which bounds fan-out regardless of trade volume.
    """
    if any(
        minutes <= 0 or minutes * MINUTE % settings.window_ms for minutes in horizons
    ):
        raise ValueError(
            f"horizons {horizons} must be positive multiples of {settings.window_seconds} seconds"
        )
    max_horizon_ms = max(horizons) * MINUTE
    close = max_by(
        "price", sort_key_within_span(trades, "trade_ms", settings.window_ms)
    ).alias("close_price")
    totals = compute_window_totals(
        trades, settings.window_seconds, TimeSemantics.EVENT, close
    )
    windows = materialize(
        totals.select(*_WINDOW_KEY, *measures_from_totals(), "close_price")
    )
    block = floor_to_multiple("bucket_ms", max_horizon_ms)
    overlapping_blocks = explode(array(block, try_add(block, lit(max_horizon_ms))))
    alerts = filter_spikes(
        with_previous_window(windows), settings.threshold_pct
    ).select(
        *_WINDOW_KEY,
        "prev_avg_price",
        "curr_avg_price",
        overlapping_blocks.alias("block"),
    )
    candidate_windows = windows.select(
        "symbol",
        block.alias("block"),
        col("bucket_ms").alias("later_ms"),
        "trade_count",
        "close_price",
    )

    def aggregate_horizon(minutes: int) -> Column:
        in_horizon = (col("later_ms") - col("bucket_ms")).between(1, minutes * MINUTE)
        return struct(
            lit(minutes).alias("horizon_minutes"),
            F.sum(when(in_horizon, col("trade_count")).otherwise(0)).alias(
                "later_trades"
            ),
            max_by("close_price", when(in_horizon, col("later_ms"))).alias(
                "later_price"
            ),
        )

    later_price = col("later_price")
    move_held = F.abs(later_price - col("curr_avg_price")) < F.abs(
        later_price - col("prev_avg_price")
    )
    outcome = (
        when(later_price.isNull(), "no_trades")
        .when(move_held, "held")
        .otherwise("reverted")
        .alias("outcome")
    )
    return (
        alerts.join(candidate_windows, ["symbol", "block"])
        .groupBy(*_WINDOW_KEY, "prev_avg_price", "curr_avg_price")
        .agg(array(*map(aggregate_horizon, horizons)).alias("outlooks"))
        .select("*", inline("outlooks"))
        .select(
            "symbol",
            "bucket_ms",
            "horizon_minutes",
            "prev_avg_price",
            "curr_avg_price",
            "later_trades",
            later_price,
            outcome,
        )
    )


def find_largest_trades(
    trades: DataFrame, settings: SpikeSettings = DEFAULT_SPIKES, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` largest trades in each alert's window, with their share of its volume.

    Spark applies the rank limit before and after the shuffle, so even a large window shuffles few rows. When the
    alerts are small enough to broadcast, trades in windows without an alert are filtered out before ranking.
    """
    windows = with_previous_window(price_aggregates(trades, settings.window_seconds))
    alerts = materialize(
        windows.filter(is_spike(settings.threshold_pct)).select(
            *_WINDOW_KEY, "total_volume"
        )
    )
    candidates = filter_valid_trades(trades).withColumn(
        "bucket_ms", floor_to_multiple("trade_ms", settings.window_ms)
    )

    def select_top_trades(df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*_WINDOW_KEY).orderBy(
            desc(col("volume") + 0.0), "record_id"
        )
        return df.withColumn("size_rank", row_number().over(rank_window)).filter(
            col("size_rank") <= top_n
        )

    if fits_broadcast(alerts):
        ranked = select_top_trades(candidates.join(broadcast(alerts), _WINDOW_KEY))
    else:
        ranked = select_top_trades(candidates).join(alerts, _WINDOW_KEY)
    volume_share = when(
        col("total_volume") > 0, col("volume") / col("total_volume")
    ).alias("volume_share")
    return ranked.select(
        "symbol", "bucket_ms", "size_rank", "record_id", "price", "volume", volume_share
    )


def find_market_wide_periods(
    trades: DataFrame,
    settings: SpikeSettings = DEFAULT_SPIKES,
    period_ms: int = 5 * MINUTE,
    min_symbols: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Find periods in which many active symbols raise alerts, indicating a market-wide shock."""
    has_spike = is_spike(settings.threshold_pct)
    conditions = {
        "alerting_symbols": has_spike,
        "rising_symbols": has_spike & (col("avg_price") > col("prev_avg_price")),
        "falling_symbols": has_spike & (col("avg_price") < col("prev_avg_price")),
    }
    alerting_count = col("alerting_symbols")
    return (
        with_previous_window(price_aggregates(trades, settings.window_seconds))
        .groupBy(floor_to_multiple("bucket_ms", period_ms).alias("period_ms"), "symbol")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("period_ms")
        .agg(
            count("*").alias("active_symbols"),
            *(count_if(name).alias(name) for name in conditions),
        )
        .filter(
            (alerting_count >= min_symbols)
            & (alerting_count >= col("active_symbols") * min_share)
        )
    )
