"""Tests of Spark physical plans, to catch performance problems that small datasets would hide."""

import pytest
from pyspark.sql.functions import col

from tickloom.operators import feed, wire
from tickloom.operators.reuse import BROADCAST_BYTES_CONF, prepare_lookup_join
from tickloom.plans import alerts, prices, reports, windows
from tickloom.sources.tables import load_registry, read_table


@pytest.fixture
def final_plan(capsys):
    def explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_windows_shuffle_once_after_partial_aggregation(spark, sample_dir, final_plan):
    plan = final_plan(windows.event_time_windows(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "PushedFilters: [IsNotNull" in plan and "arrived_at" not in plan


def test_alerts_scan_trades_once(spark, sample_dir, final_plan):
    plan = final_plan(alerts.spike_alerts(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_candles_do_not_require_sort(spark, sample_dir, final_plan):
    assert "Sort" not in final_plan(prices.ohlc_candles(spark, sample_dir))


def test_basket_selection_does_not_shuffle_trades(spark, sample_dir, final_plan):
    assert "hashpartitioning" not in final_plan(prices.basket_trades(spark, sample_dir))


def test_rank_limit_is_pushed_below_shuffle(spark, sample_dir, final_plan):
    assert (
        final_plan(reports.top_movers(spark, sample_dir)).count("WindowGroupLimit") == 2
    )


def test_each_json_parser_runs_once_in_jvm_without_shuffle(
    spark, sample_dir, final_plan
):
    plan = final_plan(
        feed.select_trades(
            feed.checked_elements(read_table(spark, sample_dir, "feed_messages"))
        )
    )
    assert (
        plan.count("from_json") == 2 and "Python" not in plan and "Exchange" not in plan
    )


def test_frames_are_decoded_once_in_arrow_batches(spark, sample_dir, final_plan):
    decoded_df = wire.decode_trades(
        read_table(spark, sample_dir, "trade_log"), load_registry(spark, sample_dir)
    )
    plan = final_plan(decoded_df.filter(wire.is_readable() & (col("price") > 0)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, as_if_huge, final_plan, limit, join
):
    spark.conf.set(BROADCAST_BYTES_CONF, limit)
    assert join in final_plan(
        spark.range(1000).join(prepare_lookup_join(spark.range(100)), "id")
    )
