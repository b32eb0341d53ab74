"""Tests that approximate results match exact results within their error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from tests.support import plain
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import create_df, group_rows, read_table_rows, trade
from tickloom.functions.clock import DAY, HOUR
from tickloom.jobs.summaries import add_distinct_sketches, add_price_sketches
from tickloom.operators import sketches
from tickloom.operators.similarity import find_similar_days
from tickloom.plans import estimates, market
from tickloom.sources.tables import read_table


def assert_quantiles(estimated, values, quantiles, rank_error):
    assert (
        sorted(estimated) == list(estimated)
        and min(values) <= estimated[0]
        and estimated[-1] <= max(values)
    )
    for estimate, quantile in zip(estimated, quantiles, strict=True):
        assert (
            sum(value < estimate for value in values)
            <= (quantile + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - rank_error) * len(values) - 1
        )


def test_price_quantiles(spark, data_dir):
    trades = plain.filter_valid_dates(
        plain.filter_valid_trades(read_table_rows(data_dir, "trades"))
    )
    trades_by_period = group_rows(
        trades, lambda row: (row.symbol, plain.millis_to_date(row.trade_ms).isoformat())
    )
    trades_by_period |= group_rows(trades, lambda row: (row.symbol, "all"))
    rows = collect_sorted_rows(estimates.approx_trade_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(trades)) for key, trades in trades_by_period.items()
    )
    for row in rows:
        assert_quantiles(
            row[3:],
            [trade.price for trade in trades_by_period[row[:2]]],
            (0.05, 0.5, 0.95),
            0.02,
        )


def test_delay_quantiles(spark, data_dir):
    delays = {}
    for row in read_table_rows(data_dir, "trades"):
        if row.symbol is not None and row.trade_ms is not None:
            venue = row.symbol.split(":")[0] if ":" in row.symbol else ""
            arrival_ms = row.arrived_at // 1000
            delays.setdefault((venue, arrival_ms // HOUR * HOUR), []).append(
                arrival_ms - row.trade_ms
            )
    rows = collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (*key, len(values), max(values)) for key, values in delays.items()
    )
    for row in rows:
        assert_quantiles(row[4:], delays[row[:2]], (0.5, 0.95, 0.99), 0.002)


def test_distinct_counts(spark, data_dir):
    trades = plain.filter_valid_trades(read_table_rows(data_dir, "trades"))
    daily_trades = group_rows(
        trades, lambda row: (row.symbol, plain.millis_to_date(row.arrived_at // 1000))
    )
    rows = collect_sorted_rows(estimates.approx_distinct_trades(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(trades)) for key, trades in daily_trades.items()
    )
    cumulative_trades = {}
    for row in rows:
        cumulative_trades[row.symbol] = (
            cumulative_trades.get(row.symbol, []) + daily_trades[row[:2]]
        )
        trade_groups = daily_trades[row[:2]], cumulative_trades[row.symbol]
        exact_counts = [
            len({trade[2:end] for trade in group})
            for group in trade_groups
            for end in (5, 3)
        ]
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_sketches_merge_idempotently_across_loads(spark, tmp_path):
    trades = spark.range(200_000).select(
        lit("A").alias("symbol"),
        (col("id") % 150_000).cast("double").alias("price"),
        lit(1.0).alias("volume"),
        col("id").alias("trade_ms"),
        timestamp_millis("id").alias("arrived_at"),
    )
    loads = {
        "early": trades.filter("trade_ms < 90000"),
        "late": trades.filter("trade_ms >= 90000"),
    }
    for load_id in ("early", "late", "early"):
        price_sketches = add_price_sketches(
            loads[load_id], load_id, f"{tmp_path}/prices"
        )
        distinct_sketches = add_distinct_sketches(
            loads[load_id], load_id, f"{tmp_path}/distinct"
        )
    (counts,) = collect_sorted_rows(
        sketches.estimate_distinct_counts(distinct_sketches.read())
    )
    assert counts.row_count == 200_000
    assert counts[3:] == pytest.approx([200_000, 150_000] * 2, rel=0.03)
    for row in collect_sorted_rows(
        sketches.estimate_price_quantiles(price_sketches.read())
    ):
        assert_quantiles(
            row[3:], [i % 150_000 for i in range(200_000)], (0.05, 0.5, 0.95), 0.01
        )


def test_load_rewrites_only_affected_sketch_partitions(spark, tmp_path):
    loads = {"first": [0, DAY, DAY], "second": [DAY, 2 * DAY], "empty": []}
    for load_id, timestamps in loads.items():
        trades = create_df(
            spark, "trades", [trade(0, "A", 1.0, millis) for millis in timestamps]
        )
        table = add_price_sketches(trades, load_id, str(tmp_path))
    assert table.changed_since(1, "trade_day") == {"1970-01-02", "1970-01-03"}
    assert [
        row.trade_count
        for row in collect_sorted_rows(table.read().orderBy("trade_day"))
    ] == [1, 3, 1]


def test_frequent_sizes(spark, data_dir):
    by_symbol = group_rows(
        plain.filter_positive_trades(read_table_rows(data_dir, "trades")),
        lambda row: row.symbol,
    )
    counts = Counter(
        (row.symbol, row.volume)
        for rows in by_symbol.values()
        if len(rows) >= 100
        for row in rows
    )
    rows = collect_sorted_rows(estimates.approx_frequent_sizes(spark, data_dir))
    frequent_keys = {
        key for key, count in counts.items() if count >= 0.03 * len(by_symbol[key[0]])
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in rows}
    for row in rows:
        assert row.symbol_trades == len(by_symbol[row.symbol])
        assert counts[row[:2]] >= 0.02 * row.symbol_trades
        assert abs(row.estimated_count - counts[row[:2]]) <= 0.01 * row.symbol_trades


def check_matches_and_get_recall(matches, data_dir):
    """Assert that each day's return vector has five matches with correct cosine similarities, and return recall@5."""
    vectors = {}
    for symbol, returns in plain.hourly_returns(data_dir).items():
        for hour, value in returns.items():
            vectors.setdefault((symbol, plain.millis_to_date(hour)), np.zeros(24))[
                hour % DAY // HOUR
            ] = value
    vectors = {
        key: vec / np.linalg.norm(vec)
        for key, vec in vectors.items()
        if (abs(vec) > 1e-9).sum() >= 3
    }
    rows = collect_sorted_rows(matches)
    matrix = np.array(list(vectors.values()))
    assert Counter(
        row[:2] for row in set(rows) if row[:2] != row[2:4]
    ) == dict.fromkeys(vectors, 5)
    assert [row.similarity for row in rows] == pytest.approx(
        [vectors[row[:2]] @ vectors[row[2:4]] for row in rows]
    )
    return np.mean(
        [
            row.similarity >= np.sort(matrix @ vectors[row[:2]])[-6] - 1e-9
            for row in rows
        ]
    )


def test_similarity_search_meets_target_recall(spark, data_dir):
    assert (
        check_matches_and_get_recall(
            market.similar_day_shapes(spark, data_dir), data_dir
        )
        >= 0.96
    )


def test_cell_based_similarity_search_has_high_recall(spark, sample_dir):
    matches = find_similar_days(
        read_table(spark, sample_dir, "window_archive"), cell_shapes=24
    )
    assert check_matches_and_get_recall(matches, sample_dir) >= 0.93
