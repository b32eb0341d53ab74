"""Edge case tests for the window, spike and report rules, using inputs small enough to verify by hand."""

import math
from datetime import date

import pytest

from tests.support.comparing import assert_rows_equal
from tests.support.tables import WINDOW_MS, create_df, make_archive_record, trade
from tickloom.functions.clock import DAY, HOUR, MINUTE, TimeSemantics
from tickloom.operators import (
    bars,
    daily,
    lookback,
    spikes,
    trade_stats,
    valuation,
    windows,
)
from tickloom.settings import SchemaIds, SpikeSettings

EPOCH_DATE = date(1970, 1, 1)


def test_window_reports_unweighted_mean_and_first_and_last_trade_times(spark):
    trades = [
        trade(1, "A", -1.5, 7, volume=9.0),
        trade(2, "A", -0.5, WINDOW_MS - 1),
        trade(3, "A", math.nan, 8),
    ]
    trades += [trade(4, "A", 4.0, -1), trade(5, "A", 5.0, 3 * WINDOW_MS)]
    assert_rows_equal(
        windows.price_aggregates(create_df(spark, "trades", trades)),
        [
            ("A", -WINDOW_MS, -1, -1, 4.0, 4.0, 4.0, 1.0, 1),
            ("A", 0, 7, WINDOW_MS - 1, -1.0, -1.5, -0.5, 10.0, 2),
            ("A", 3 * WINDOW_MS, 3 * WINDOW_MS, 3 * WINDOW_MS, 5.0, 5.0, 5.0, 1.0, 1),
        ],
    )


def test_spike_detection_edge_cases(spark):
    avg_prices = {
        "exactly two percent": {0: 100.0, 1: 102.0, 2: 100.0},
        "falls": {0: 100.0, 1: 50.0},
        "through zero": {0: 5.0, 1: 0.0, 2: 5.0, 3: 10.0},
        "creeps": {0: 100.0, 1: 101.5, 2: 103.0},
        "after days": {0: 1.0, 9000: 2.0},
        "negative": {0: -10.0, 1: -11.0},
        "alone": {0: 1.0},
    }
    trades = [
        trade(0, symbol, price, window_index * WINDOW_MS)
        for symbol, prices in avg_prices.items()
        for window_index, price in prices.items()
    ]
    assert_rows_equal(
        spikes.detect_trade_alerts(create_df(spark, "trades", trades)).drop(
            "bucket_ms", "window_start"
        ),
        [
            ("exactly two percent", 100.0, 102.0, 2.0, 0),
            ("falls", 100.0, 50.0, 50.0, 0),
            ("through zero", 5.0, 0.0, 100.0, 0),
            ("through zero", 5.0, 10.0, 100.0, 0),
            ("after days", 1.0, 2.0, 100.0, 8999),
            ("negative", -10.0, -11.0, 10.0, 0),
        ],
    )


def test_nan_price_change_does_not_trigger_alert(spark):
    records = [
        make_archive_record(0, "A", price, i * WINDOW_MS)
        for i, price in enumerate([math.inf, 1.0, math.nan, 2.0])
    ]
    assert_rows_equal(
        spikes.detect_window_alerts(create_df(spark, "window_archive", records), 2.0),
        [],
    )


def test_arrival_windows_use_arrival_time_for_out_of_order_trades(spark):
    trades_df = create_df(
        spark,
        "trades",
        [trade(1, "A", 100.0, 9000), trade(2, "A", 110.0, 5, arrived_at=10_000_000)],
    )
    alerts_df = spikes.detect_trade_alerts(
        trades_df,
        SpikeSettings(window_seconds=10, threshold_pct=10.0),
        TimeSemantics.ARRIVAL,
    )
    assert_rows_equal(alerts_df, [("A", 10_000, 5, 100.0, 110.0, 10.0, 0)])


def test_parameter_sweep_returns_all_combinations_for_empty_input(spark):
    sweep_df = spikes.sweep_alert_settings(
        create_df(spark, "trades", []), sizes=[10, 30], thresholds=[1, 2]
    )
    assert_rows_equal(
        sweep_df,
        [
            (size, threshold, 0, 0, 0, 0)
            for size in (10, 30)
            for threshold in (1.0, 2.0)
        ],
    )


def test_mover_rank_breaks_ties_by_symbol_and_sorts_nulls_last(spark):
    prices_by_symbol = {
        "up": [10.0, 15.0],
        "down": [10.0, 5.0],
        "from zero": [0.0, 2.0],
        "lone": [7.0],
    }
    records = [
        make_archive_record(record_id, symbol, price, 0)
        for symbol, prices in prices_by_symbol.items()
        for record_id, price in enumerate(prices)
    ]
    report_df = daily.summarize_archive(create_df(spark, "window_archive", records * 2))
    assert_rows_equal(
        report_df.select(
            "symbol",
            "trade_day",
            "record_count",
            "volatility",
            "move_percent",
            "mover_rank",
        ),
        [
            ("down", EPOCH_DATE, 2, math.sqrt(12.5), -50.0, 1),
            ("up", EPOCH_DATE, 2, math.sqrt(12.5), 50.0, 2),
            ("lone", EPOCH_DATE, 1, None, 0.0, 3),
            ("from zero", EPOCH_DATE, 2, math.sqrt(2), None, 4),
        ],
    )


def test_daily_median_within_and_across_bins(spark):
    prices_by_symbol = {
        "close": [100.003, 100.001, 100.004, 100.002],
        "apart": [1.0, 2.0, 8.0, 9.0],
        "repeats": [3.0, 3.0, 50.0],
    }
    trades = [
        trade(record_id, symbol, price, DAY - 1)
        for symbol, prices in prices_by_symbol.items()
        for record_id, price in enumerate(prices)
    ]
    stats_df = trade_stats.compute_daily_statistics(create_df(spark, "trades", trades))
    expected = [
        ("close", 100.0025, 100.002),
        ("apart", 5.0, 9.0),
        ("repeats", 3.0, 50.0),
    ]
    assert_rows_equal(stats_df.select("symbol", "median_price", "twap"), expected)


@pytest.mark.parametrize("far_id", [9, 2**63 // MINUTE - 8, 2**63 - 1])
def test_candle_open_and_close_order_by_time_then_id_for_any_id_range(spark, far_id):
    times_and_ids = [(-MINUTE, 3), (-MINUTE, 4), (-1, -7), (-1, far_id)]
    trades = [
        trade(record_id, "A", float(price), trade_ms)
        for price, (trade_ms, record_id) in enumerate(times_and_ids, 1)
    ]
    assert_rows_equal(
        bars.build_candles(create_df(spark, "trades", trades)).select(
            "open_price", "close_price"
        ),
        [(1.0, 4.0)],
    )


def test_lookback_includes_start_and_excludes_current_timestamp(spark):
    gaps = {
        "at the start": WINDOW_MS,
        "before the start": WINDOW_MS + 1,
        "same millisecond": 0,
        "just before": 1,
    }
    trades = [trade(1, symbol, 100.0, -gap) for symbol, gap in gaps.items()] + [
        trade(2, symbol, 102.0, 0) for symbol in gaps
    ]
    moves_df = lookback.detect_fast_moves(create_df(spark, "trades", trades))
    assert_rows_equal(
        moves_df.select("symbol", "change_percent"),
        [("at the start", 2.0), ("just before", 2.0)],
    )


def test_volume_bars_sum_fractional_volumes_without_rounding_error(spark):
    trades = [trade(i, "A", 1.0, i * 20_000, volume=0.1) for i in range(10)]
    bars_df = bars.build_equal_volume_bars(create_df(spark, "trades", trades), bars=10)
    assert_rows_equal(
        bars_df.select("bar_no", "trade_count"), [(bar_no, 1) for bar_no in range(10)]
    )


def test_cash_rate_is_valid_for_one_hour_inclusive_across_midnight(spark):
    offsets_ms = {
        "too early": -2,
        "same moment": -1,
        "next day": 0,
        "last moment": HOUR - 1,
        "too old": HOUR,
    }
    instruments = [(symbol, "X", "B", "A", False, None) for symbol in offsets_ms] + [
        ("rate", "X", "A", "CASH", False, None)
    ]
    trades = [
        trade(0, symbol, 1.0, DAY + offset_ms)
        for symbol, offset_ms in offsets_ms.items()
    ]
    trades += [trade(2, "rate", 7.0, DAY - 1), trade(1, "rate", 5.0, DAY - 1)]
    turnover_df = valuation.cash_turnover(
        create_df(spark, "trades", trades),
        create_df(spark, "instruments", instruments),
        "CASH",
    )
    assert_rows_equal(
        turnover_df.select("symbol", "cash_turnover"),
        [*zip(offsets_ms, [None, 7.0, 7.0, 7.0, None]), ("rate", 12.0)],
    )


@pytest.mark.parametrize(
    "seconds, percent",
    [(0, 2), (-30, 2), (1.5, 2), (30, math.nan), (30, math.inf), (30, -1)],
)
def test_invalid_settings_are_rejected(seconds, percent):
    with pytest.raises(ValueError):
        SpikeSettings(seconds, percent)


def test_schema_id_must_fit_in_four_bytes():
    with pytest.raises(ValueError):
        SchemaIds(alert=2**32)
