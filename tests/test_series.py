"""Tests that a segmented series produces the same results as a single window over the full series."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, row_number

from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import create_df, group_rows
from tickloom.operators import series
from tickloom.operators.series import Series, with_previous


def unsegmented_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a hot key with about half its rows at one timestamp, a key too small to segment, and a single-row key."""
    rng = random.Random(3)
    keys = ["hot"] * 900 + ["short"] * 8 + ["single"]
    records = []
    for row_id, key in enumerate(keys):
        timestamp = rng.choice([0, rng.randint(-500, 500)])
        sparse_value = rng.choice([None] * 50 + [row_id])
        records.append((key, timestamp, row_id, rng.randint(-9, 99), sparse_value))
    return create_df(
        spark, "key string, time bigint, id bigint, value bigint, rare bigint", records
    )


@pytest.fixture
def cut(rows, as_if_huge):
    return Series.of(rows, ["key"], ["time", "id"])


def test_only_long_series_are_segmented(cut):
    assert_rows_equal(cut.long_rows.select("key").distinct(), [("hot",)])
    assert_rows_equal(
        cut.short_rows.select("key").distinct(), [("short",), ("single",)]
    )


def test_series_small_relative_to_partition_size_are_not_segmented(spark, request):
    spark.conf.set(series.SEGMENT_ROWS, 16)
    request.addfinalizer(lambda: spark.conf.unset(series.SEGMENT_ROWS))
    uniform_df = spark.range(4000).withColumn("key", col("id") % 20)
    assert not Series.of(uniform_df, ["key"], ["id"]).is_cut
    assert Series.of(uniform_df.filter("key < 2"), ["key"], ["id"]).is_cut


def test_window_partitions_stay_small_under_key_and_timestamp_skew(cut):
    numbered_series = cut.trailing(
        1, lambda df, window: df.withColumn("position", row_number().over(window))
    )
    assert numbered_series.rows.agg(F.max("position")).first()[0] < 150


def test_window_aggregates_span_segment_boundaries(rows, cut):
    aggregated_series = cut.fold(
        count=series.running_count(),
        sum=series.running_sum("value"),
        max=series.running_max("rare"),
        total=series.series_sum("value"),
        previous=series.previous("value"),
        latest=series.latest("rare"),
    )
    expected_df = rows.select(
        "*",
        row_number().over(unsegmented_window()),
        F.sum("value").over(unsegmented_window()),
        F.max("rare").over(unsegmented_window()),
        F.sum("value").over(Window.partitionBy("key")),
        lag("value").over(unsegmented_window()),
        last("rare", ignorenulls=True).over(
            unsegmented_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_rows_equal(aggregated_series.rows, expected_df)


def test_trailing_frame_can_span_multiple_segments(rows, cut):
    def add_rolling_sum(df, window):
        return df.withColumn("sum", F.sum("value").over(window.rowsBetween(-70, 0)))

    assert_rows_equal(
        cut.trailing(70, add_rolling_sum).rows,
        add_rolling_sum(rows, unsegmented_window()),
    )


def test_numbered_rows_are_returned_in_order(cut):
    for key_rows in group_rows(
        cut.numbered("number").collect(), lambda row: row.key
    ).values():
        assert [row.number for row in key_rows] == list(range(len(key_rows)))
        assert key_rows == sorted(key_rows, key=lambda row: (row.time, row.id))


@pytest.mark.parametrize("most_cuts", [0, 12])
def test_segments_stay_small_when_boundaries_exceed_broadcast_limit(
    rows, as_if_huge, monkeypatch, most_cuts
):
    monkeypatch.setattr(series, "_MOST_CUTS", most_cuts)
    segmented_series = Series.of(rows, ["key"], ["time", "id"])
    numbered_series = segmented_series.trailing(
        1, lambda df, window: df.withColumn("position", row_number().over(window))
    )
    assert numbered_series.rows.agg(F.max("position")).first()[0] < 150
    hot_key_rows = collect_sorted_rows(
        segmented_series.fold(sum=series.running_sum("value")).rows.filter(
            "key = 'hot'"
        )
    )
    assert len(hot_key_rows) == 900
    assert [row.sum for row in hot_key_rows] == list(
        accumulate(row.value for row in hot_key_rows)
    )


def test_previous_row_is_found_across_empty_blocks(spark):
    records = [
        ("a", -11, 1),
        ("a", -1, None),
        ("a", 0, 3),
        ("a", 4, 4),
        ("a", 9, 5),
        ("a", 95, 6),
        ("b", 5, 7),
    ]
    df = create_df(spark, "key string, time bigint, value bigint", records)
    expected = [
        (*row, previous_value)
        for row, previous_value in zip(records, [None, 1, None, 3, 4, 5, None])
    ]
    assert_rows_equal(with_previous(df, ["key"], "time", 10, before="value"), expected)
