"""Tests comparing stateful and iterative algorithms with pure-Python reference implementations."""

import math
import random
from statistics import fmean, stdev

import pytest

from tests.support import plain
from tests.support.comparing import assert_rows_equal
from tests.support.tables import (
    WINDOW_MS,
    create_df,
    group_rows,
    make_archive_record,
    read_table_rows,
    trade,
)
from tickloom.operators.clipping import compute_sigma_clipped_means
from tickloom.operators.components import find_connected_components
from tickloom.operators.drift import detect_drift
from tickloom.plans import market, signals


def reference_drifts(records):
    cusum_up = cusum_down = steps_since_reset = 0
    for prev_row, row in zip(records, records[1:]):
        log_return = math.log(row.avg_price / prev_row.avg_price)
        cusum_up = max(0, cusum_up + log_return)
        cusum_down = max(0, cusum_down - log_return)
        steps_since_reset = steps_since_reset + 1
        if max(cusum_up, cusum_down) >= 0.05:
            yield *row[:3], "up" if cusum_up >= 0.05 else "down", max(
                cusum_up, cusum_down
            ), steps_since_reset
            cusum_up = cusum_down = steps_since_reset = 0


def test_exponential_smoothing(spark, data_dir):
    expected = []
    for records in plain.read_price_histories(data_dir).values():
        ewma_price, variance = records[0].avg_price, None
        expected.append((*records[0][:3], ewma_price, None))
        for prev_row, row in zip(records, records[1:]):
            squared_return = math.log(row.avg_price / prev_row.avg_price) ** 2
            ewma_price = 0.94 * ewma_price + 0.06 * row.avg_price
            variance = (
                squared_return
                if variance is None
                else 0.94 * variance + 0.06 * squared_return
            )
            expected.append((*row[:3], ewma_price, math.sqrt(variance)))
    assert_rows_equal(signals.ewma_volatility(spark, data_dir), expected)


def test_drift_signals(spark, data_dir):
    expected = [
        signal
        for records in plain.read_price_histories(data_dir).values()
        for signal in reference_drifts(records)
    ]
    assert_rows_equal(signals.cusum_drift_alerts(spark, data_dir), expected)


def test_drift_is_detected_within_and_across_segments(spark, as_if_huge):
    rng, histories = random.Random(4), []
    for symbol, trend, noise in [
        ("slow", 0.0003, 0.0),
        ("steady", -0.011, 0.0),
        ("calm", 0, 0.004),
        ("wild", 0, 0.04),
    ]:
        prices = [100.0]
        while len(prices) < 600:
            prices.append(prices[-1] * rng.lognormvariate(trend, noise))
        histories.append(
            [
                make_archive_record(i, symbol, price, i * WINDOW_MS)
                for i, price in enumerate(prices)
            ]
        )
    archive = create_df(
        spark, "window_archive", [row for records in histories for row in records]
    )
    assert_rows_equal(
        detect_drift(archive),
        [signal for records in histories for signal in reference_drifts(records)],
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_sigma_clipping_iterates_until_convergence(spark, request, is_crowded):
    if is_crowded:
        request.getfixturevalue("as_if_huge")
    inliers = [100 + i / 100 for i in range(200)]
    assert max(inliers) - fmean(inliers) < 3 * stdev(inliers)
    trades = [
        trade(i, "A", price, 0)
        for i, price in enumerate([*inliers, 1e3, 1e5, 1e7, 1e9])
    ]
    assert_rows_equal(
        compute_sigma_clipped_means(create_df(spark, "trades", trades)),
        [("A", 0, 204, 200, 4, fmean(inliers))],
    )


def test_connected_components_of_long_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 140)),
    ]
    components = find_connected_components(
        create_df(spark, "one bigint, other bigint", edges).repartition(4)
    )
    assert_rows_equal(
        components,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 140), 150]],
    )


def test_asset_prices_use_shortest_path_with_ties_broken_by_trade_count(
    spark, data_dir
):
    pairs = {
        row.symbol: (row.base_asset, row.quote_asset)
        for row in read_table_rows(data_dir, "instruments")
    }
    pairs = {
        symbol: pair
        for symbol, pair in pairs.items()
        if None not in pair and pair[0] != pair[1]
    }
    trades = [
        row
        for row in plain.filter_valid_dates(
            plain.filter_positive_trades(read_table_rows(data_dir, "trades"))
        )
        if row.symbol in pairs
    ]
    trades.sort(key=lambda row: (row.trade_ms, row.record_id))
    expected = []
    for day, day_trades in group_rows(
        trades, lambda row: plain.millis_to_date(row.trade_ms)
    ).items():
        trades_by_symbol = group_rows(day_trades, lambda row: row.symbol)
        assets = {asset for symbol in trades_by_symbol for asset in pairs[symbol]}
        routes = {"ZUDOL": (0, None, 1.0)}
        for hops in range(1, len(assets)):
            known_prices = {asset: route[2] for asset, route in routes.items()}
            for symbol in sorted(
                trades_by_symbol,
                key=lambda symbol: (-len(trades_by_symbol[symbol]), symbol),
            ):
                (base, quote), price = pairs[symbol], trades_by_symbol[symbol][-1].price
                if quote in known_prices:
                    routes.setdefault(base, (hops, symbol, known_prices[quote] * price))
                if base in known_prices:
                    routes.setdefault(quote, (hops, symbol, known_prices[base] / price))
        expected += [
            (day, asset, *routes.get(asset, (None, None, None))) for asset in assets
        ]
    assert_rows_equal(market.asset_cash_prices(spark, data_dir), expected)
