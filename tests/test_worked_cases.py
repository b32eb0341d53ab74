"""Test the built-in queries on small inputs with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import (
    MIDNIGHT_MS,
    WINDOW_MS,
    to_arrow_table,
    make_archive_record,
    trade,
)
from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.plans import (
    alerts,
    feed,
    market,
    prices,
    reports,
    signals,
    topics,
    windows,
)
from tickloom.schemas import INPUT_TABLES
from tickloom.sources.tables import table_path

TODAY = date(2025, 3, 9)
TOMORROW = date(2025, 3, 10)
HOUR_US = 1000 * HOUR


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows to the standard input tables, leaving unspecified tables empty."""

    def write_tables(**rows_by_table):
        for name in INPUT_TABLES:
            pq.write_table(
                to_arrow_table(name, rows_by_table.get(name, [])),
                table_path(str(tmp_path), name),
            )
        return str(tmp_path)

    return write_tables


def hour_to_micros(hour):
    return 1000 * MIDNIGHT_MS + hour * HOUR_US


def test_uptime(spark, tables):
    subscriptions = [
        (1, "A", 2),
        (1, "A", 3),
        (2, "A", 5),
        (3, "A", 20),
        (1, "B", 7),
        (9, "B", 1),
    ]
    data_dir = tables(
        subscriptions=[
            (connection_id, symbol, hour_to_micros(hour))
            for connection_id, symbol, hour in subscriptions
        ],
        feed_messages=[
            (connection_id, connection_id, hour_to_micros(hour), None)
            for connection_id, hour in ((1, 6), (2, 10), (3, 27))
        ],
    )
    expected = [("A", TODAY, 3, 12, 1, 2, 10), ("A", TOMORROW, 1, 3, 0, 1, 21)]
    expected += [("B", day, 0, 0, 0, 1, 24) for day in (TODAY, TOMORROW)]
    expected_micros = [
        (*row[:3], row[3] * HOUR_US, row[4] * HOUR_US, row[5], row[6] * HOUR_US)
        for row in expected
    ]
    assert_rows_equal(feed.feed_uptime(spark, data_dir), expected_micros)


def test_retention_headroom(spark, tables):
    bytes_by_hour = {20: 5, 22: 4, 23: 1, 24: 2}
    log = [
        (0, hour, b"k", bytes(size - 1), hour_to_micros(hour))
        for hour, size in bytes_by_hour.items()
    ]
    expected = [
        (TODAY, 3, 10, 5, hour_to_micros(20), 2**28 - 5),
        (TOMORROW, 1, 2, 3, hour_to_micros(24), 2**28 - 3),
    ]
    actual_df = topics.topic_retention_headroom(spark, tables(trade_log=log * 2))
    assert_rows_equal(actual_df, [("trades", 0, *row) for row in expected])


def test_offset_gaps(spark, tables):
    log = [(0, offset, None, None, 0) for offset in (3, 4, 4, 5, 9, 65_535, 65_536)]
    expected = [(3, 5, 1, 3), (9, 9, 0, 65_525), (65_535, 65_536, 0, None)]
    assert_rows_equal(
        topics.topic_offset_gaps(spark, tables(trade_log=log)),
        [("trades", 0, *row) for row in expected],
    )


def test_top_movers(spark, tables):
    closes = [
        ("A", 0, 110.0),
        ("B", 0, 120.0),
        ("C", 0, 100.0),
        ("A", DAY, 105.0),
        ("B", DAY, 50.0),
    ]
    points = [
        (symbol, price, day_ms + offset_ms)
        for symbol, day_ms, close in closes
        for offset_ms, price in ((0, 100.0), (WINDOW_MS, close))
    ]
    archive = [
        make_archive_record(i, symbol, price, MIDNIGHT_MS + offset_ms)
        for i, (symbol, price, offset_ms) in enumerate(points)
    ]
    assert_rows_equal(
        reports.top_movers(spark, tables(window_archive=archive)).drop(
            "first_price", "last_price"
        ),
        [
            (TODAY, "gainer", 1, "B", 20.0, 1),
            (TODAY, "gainer", 2, "A", 10.0, 1),
            (TOMORROW, "gainer", 1, "A", 5.0, 2),
            (TOMORROW, "loser", 1, "B", -50.0, 1),
        ],
    )


def make_window_trades(symbol, prices_by_window):
    return [
        trade(window_index, symbol, price, MIDNIGHT_MS + window_index * WINDOW_MS)
        for window_index, price in prices_by_window.items()
    ]


def test_alerts_up_to_five_minutes_apart_are_one_episode(spark, tables):
    actual_df = alerts.alert_episodes(
        spark,
        tables(
            trades=make_window_trades("A", {0: 100.0, 1: 110.0, 11: 55.0, 22: 66.0})
        ),
    )
    first_ms, second_ms, third_ms = (
        MIDNIGHT_MS + window_index * WINDOW_MS for window_index in (1, 11, 22)
    )
    assert_rows_equal(
        actual_df,
        [
            ("A", first_ms, second_ms, 2, 1, 50.0, 100.0, 55.0),
            ("A", third_ms, third_ms, 1, 1, 20.0, 55.0, 66.0),
        ],
    )


def test_price_move_holds_then_reverts(spark, tables):
    data_dir = tables(
        trades=make_window_trades(
            "A", {0: 100.0, 1: 103.0, 4: 102.0, 12: 101.5, 62: 103.0}
        )
    )
    outcomes = [
        (1, 0, None, "no_trades"),
        (5, 1, 102.0, "held"),
        (30, 2, 101.5, "reverted"),
    ]
    expected = [
        ("A", MIDNIGHT_MS + WINDOW_MS, minutes, 100.0, 103.0, *rest)
        for minutes, *rest in outcomes
    ]
    assert_rows_equal(alerts.alert_follow_through(spark, data_dir), expected)


def test_market_wide_spike_requires_three_alerting_symbols(spark, tables):
    later_window = 5 * MINUTE // WINDOW_MS
    price_moves = {
        "A": {1: 2.0, 2: 1.0, later_window: 9.0},
        "B": {1: 2.0, later_window: 9.0},
        "C": {9: 0.5},
        "D": {},
    }
    trades = [
        row
        for symbol, prices_by_window in price_moves.items()
        for row in make_window_trades(symbol, {0: 1.0} | prices_by_window)
    ]
    assert_rows_equal(
        alerts.market_wide_spikes(spark, tables(trades=trades)),
        [(MIDNIGHT_MS, 4, 3, 2, 2)],
    )


def test_max_drawdown(spark, tables):
    points = [("A", price) for price in (8.0, 10.0, 10.0, 5.0, 9.0, 10.0, 5.0)] + [
        ("B", 1.0),
        ("B", 2.0),
    ]
    data_dir = tables(
        window_archive=[
            make_archive_record(i, symbol, price, i * WINDOW_MS)
            for i, (symbol, price) in enumerate(points)
        ]
    )
    expected = [
        ("A", 50.0, WINDOW_MS, 10.0, 3 * WINDOW_MS, 5.0, 5 * WINDOW_MS),
        ("B", 0.0, *[None] * 5),
    ]
    assert_rows_equal(signals.max_drawdown(spark, data_dir), expected)


def test_basket_index(spark, tables):
    closes = [
        ("A", 10.0, 0),
        ("A", 20.0, 1),
        ("B", 4.0, 1),
        ("OTHER", 1.0, 2),
        ("B", 2.0, 3),
    ]
    data_dir = tables(
        window_archive=[
            make_archive_record(i, symbol, price, hour * HOUR)
            for i, (symbol, price, hour) in enumerate(closes)
        ],
        instruments=[
            (symbol, None, None, None, symbol != "OTHER", None)
            for symbol in ("A", "B", "OTHER")
        ],
    )
    assert_rows_equal(
        market.basket_index(spark, data_dir),
        [(0, 1, 0, 100.0), (HOUR, 2, 1, 200.0), (3 * HOUR, 1, 2, 150.0)],
    )


def test_queries_handle_extreme_trade_timestamps(spark, tables):
    trade_times = [-(2**63), 1 - 2**63, MIDNIGHT_MS, 2**63 - 2, 2**63 - 1] * 3
    data_dir = tables(
        trades=[
            trade(i, "A", 1.0 + i, trade_ms, arrived_at=hour_to_micros(0))
            for i, trade_ms in enumerate(trade_times)
        ]
    )
    queries = [
        windows.event_time_windows,
        windows.multi_size_windows,
        windows.late_trade_upsert,
        alerts.spike_alerts,
    ]
    queries += [
        prices.ohlc_candles,
        prices.running_vwap,
        prices.trade_level_spikes,
        prices.bad_tick_filter,
    ]
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(lambda query: collect_sorted_rows(query(spark, data_dir)), queries)
        )
    assert [row.trade_count for row in results[0]] == [6, 3, 6]
    assert all(results)
