"""Tests for streaming backlog processing: micro-batch counts and state store usage."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.tables import (
    MIDNIGHT_MS,
    StreamInputDir,
    to_arrow_table,
    create_df,
    group_rows,
    read_table_rows,
    trade,
)
from tests.test_streams import expected_notifications
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.plans import streams
from tickloom.streaming import dedup, windows
from tickloom.streaming.job import Locations, StreamJob, stop_all
from tickloom.streaming.relay import BATCH_ROWS_CONF, slice_by_arrival
from tickloom.streaming.state import STATE_PARTITIONS_CONF, state_defaults


@pytest.fixture
def small_batches(spark):
    spark.conf.set(BATCH_ROWS_CONF, 1000)
    yield
    spark.conf.unset(BATCH_ROWS_CONF)


@pytest.fixture(scope="module")
def backlog_dir(odd_dir, tmp_path_factory):
    """Edge-case dataset with 70,000 synthetic trades, a price jump every 100 seconds and a one-hour gap."""
    data_dir = tmp_path_factory.mktemp("backlog")
    shutil.copytree(
        odd_dir,
        data_dir,
        ignore=shutil.ignore_patterns("trades.parquet"),
        dirs_exist_ok=True,
    )
    symbols = [row.symbol for row in read_table_rows(odd_dir, "instruments")]
    timestamps = (MIDNIGHT_MS + i * 20 + i // 35_000 * HOUR for i in range(70_000))
    trades = [
        trade(i, symbols[i % len(symbols)], 97.0 + i // 5000 % 2 * 16, millis)
        for i, millis in enumerate(timestamps)
    ]
    pq.write_table(to_arrow_table("trades", trades), data_dir / "trades.parquet")
    return str(data_dir)


@pytest.fixture
def in_one_batch(spark, backlog_dir, tmp_path, monkeypatch):
    """Return a job runner that asserts each query uses at most one data batch and one batch to close windows."""

    def run(query):
        monkeypatch.setattr(
            Locations, "fresh", lambda *_: Locations.under(str(tmp_path))
        )
        result = query(spark, backlog_dir)
        assert {
            batch.name for batch in tmp_path.glob("checkpoint/*/commits/[0-9]*")
        } == {"0", "1"}
        return result

    return run


@pytest.fixture
def in_three_batches(spark, backlog_dir, tmp_path, monkeypatch):
    """Return a job runner that processes three slices and asserts only the last remains in the file listing."""

    def run(query):
        monkeypatch.setattr(
            Locations, "fresh", lambda *_: Locations.under(str(tmp_path))
        )
        result = query(spark, backlog_dir)
        remaining_files = spark.read.parquet(
            f"{tmp_path}/checkpoint/ordered-arrivals"
        ).inputFiles()
        assert {Path(file).parent.name for file in remaining_files} == {
            "slice=0000000000-00000002"
        }
        return result

    spark.conf.set(BATCH_ROWS_CONF, 25_000)
    yield run
    spark.conf.unset(BATCH_ROWS_CONF)


@pytest.fixture
def wide_shuffles(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(STATE_PARTITIONS_CONF)


@pytest.fixture
def most_tasks(spark):
    """Return a callable giving the max tasks per stage since the test began. Each task sends a result to the driver."""
    sc = spark.sparkContext

    def run_marker_stage():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    def get_max_task_count():
        stage_ids = range(first_stage_id, run_marker_stage())
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(
            stage.numTasks
            for stage in map(sc.statusTracker().getStageInfo, stage_ids)
            if stage
        )

    first_stage_id = run_marker_stage()
    return get_max_task_count


def test_dedup_stores_only_last_hour_of_state_and_writes_no_changelog(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path, "trades")
    locations = Locations.under(f"{tmp_path}/job")
    input_dir.deliver(
        [trade(i, "A", 1.0, MIDNIGHT_MS + i // 2 * MINUTE) for i in range(2000)]
    )
    assert (
        dedup.trade_dedup_job(spark, input_dir.source, locations)
        .finish()
        .read("clean_trades")
        .count()
        == 1000
    )
    checkpoint = Path(locations.checkpoint, "clean_trades")
    with state_defaults(spark):
        assert (
            spark.read.format("statestore").load(str(checkpoint), batchId=0).count()
            == 62
        )
    assert not list(checkpoint.rglob("*.changelog"))


def test_dedup_detects_earliest_and_latest_duplicates_across_batches_and_runs(
    spark, tmp_path, small_batches
):
    input_dir = StreamInputDir(tmp_path, "trades")
    locations = Locations.under(f"{tmp_path}/job")
    timestamps = range(MIDNIGHT_MS, MIDNIGHT_MS + 15 * HOUR, MINUTE)
    duplicates = [
        trade(3 * millis + i, "A", price, millis, arrived_at=millis * 1000 + delay_us)
        for millis in timestamps
        for i, (price, delay_us) in enumerate(
            [(0.0, -MINUTE * 1000), (-0.0, 0), (0.0, HOUR * 1000 + 999)]
        )
    ]
    duplicates.sort(key=lambda row: row.arrived_at)
    for run_rows in (
        duplicates[:1790] + duplicates[1799:1800],
        duplicates[1790:1799] + duplicates[1800:],
    ):
        input_dir.deliver(run_rows[::2])
        input_dir.deliver(run_rows[1::2])
        job = dedup.trade_dedup_job(
            spark, replace(input_dir.source, disorder_ms=5 * MINUTE), locations
        ).catch_up()
    assert_rows_equal(
        job.read("clean_trades").select("trade_ms"),
        [(millis,) for millis in timestamps],
    )
    assert job.read("clean_trades").columns == list(duplicates[0]._fields)
    assert job.read("not_admitted").isEmpty()


def test_slices_split_skewed_input_and_contain_all_rows_in_their_range(
    spark, small_batches
):
    timestamps = [MIDNIGHT_MS + offset_ms for offset_ms in range(-1500, 1500)] + [
        MIDNIGHT_MS
    ] * 5000
    trades = create_df(
        spark,
        "trades",
        [trade(i, "A", 1.0, millis) for i, millis in enumerate(timestamps)],
    )
    sliced, _ = slice_by_arrival(0, col("arrived_at"))(trades, {})
    rows = sorted(
        collect_sorted_rows(sliced), key=lambda row: (row.slice, row.arrived_at)
    )
    assert [row.trade_ms for row in rows] == sorted(timestamps)
    for slice_id, (first, *others) in group_rows(rows, lambda row: row.slice).items():
        assert len(others) < 1500
        assert {
            row.slice
            for row in rows
            if first.whole_after_us < row.arrived_at < first.whole_before_us
        } <= {slice_id}


def test_notifications_process_small_backlog_in_one_batch(in_one_batch, backlog_dir):
    result = in_one_batch(streams.stream_alert_cooldown)
    assert_rows_equal(result, expected_notifications(backlog_dir))


def test_silent_symbols_process_small_backlog_in_one_batch(in_one_batch, backlog_dir):
    result = in_one_batch(streams.stream_silent_symbols)
    assert_matches_sql(result, streams.STREAM_SILENT_SYMBOLS_SQL, backlog_dir)


def test_warm_start_alerts_process_small_backlog_in_one_batch(
    in_one_batch, backlog_dir
):
    result = in_one_batch(streams.stream_warm_start)
    assert_matches_sql(result, streams.STREAM_WARM_START_SQL, backlog_dir)


def test_event_windows_process_small_backlog_in_one_batch(in_one_batch, backlog_dir):
    result = in_one_batch(streams.stream_event_windows)
    assert_matches_sql(result, streams.STREAM_EVENT_WINDOWS_SQL, backlog_dir)


def test_alert_reactions_process_small_backlog_in_one_batch(in_one_batch, backlog_dir):
    result = in_one_batch(streams.stream_alert_reaction)
    assert_matches_sql(result, streams.STREAM_ALERT_REACTION_SQL, backlog_dir)


def test_sliding_windows_process_small_backlog_in_one_batch(in_one_batch, backlog_dir):
    result = in_one_batch(streams.stream_sliding_windows)
    assert_matches_sql(result, streams.STREAM_SLIDING_WINDOWS_SQL, backlog_dir)


def test_file_count_per_slice_does_not_grow_with_input_partitions(
    spark, tmp_path, small_batches
):
    trades = create_df(
        spark, "trades", [trade(i, "A", 1.0, MIDNIGHT_MS + i) for i in range(4000)]
    )
    sliced, _ = slice_by_arrival(0)(trades.repartition(10), {})
    sliced.write.partitionBy("slice").parquet(f"{tmp_path}/slices")
    assert [
        len(list(slice_dir.glob("*.parquet")))
        for slice_dir in tmp_path.glob("slices/slice=*")
    ] == [2] * 4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/slices").select("record_id"),
        [(i,) for i in range(4000)],
    )


def test_slices_remain_readable_after_repeated_query_interruptions(
    spark, tmp_path, small_batches, monkeypatch
):
    input_dir = StreamInputDir(tmp_path, "trades")
    locations = Locations.under(f"{tmp_path}/job")
    original_start = StreamJob._start
    input_dir.deliver([trade(i, "A", 1.0, MIDNIGHT_MS + i * 100) for i in range(5000)])

    def start_and_stop(job, writers, short_lived):
        queries = original_start(job, writers, short_lived)
        if writers == job._stages[-1].writers:
            stop_all(queries)
        return queries

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "_start", start_and_stop)
        for _ in range(3):
            with pytest.raises((RuntimeError, StreamingQueryException)):
                windows.sliding_windows_job(
                    spark, input_dir.source, locations
                ).catch_up()
    windows.sliding_windows_job(spark, input_dir.source, locations).catch_up()
    input_dir.deliver([trade(5000, "A", 1.0, MIDNIGHT_MS + HOUR)])
    job = windows.sliding_windows_job(spark, input_dir.source, locations).finish()
    assert job.read("price_aggregates").agg(F.sum("trade_count")).first()[0] == 3 * 5001
    assert len(list(Path(locations.checkpoint).glob("ordered-arrivals/slice=*"))) == 1


def test_notifications_clean_up_processed_slices_and_avoid_broadcast(
    in_three_batches, backlog_dir, monkeypatch, capsys
):
    def explain_and_stop(queries):
        for query in queries:
            query.explain()
        stop_all(queries)

    monkeypatch.setattr("tickloom.streaming.job.stop_all", explain_and_stop)
    assert_rows_equal(
        in_three_batches(streams.stream_alert_cooldown),
        expected_notifications(backlog_dir),
    )
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "Broadcast" not in plans


def test_silent_symbols_clean_up_processed_slices(in_three_batches, backlog_dir):
    result = in_three_batches(streams.stream_silent_symbols)
    assert_matches_sql(result, streams.STREAM_SILENT_SYMBOLS_SQL, backlog_dir)


def test_warm_start_alerts_clean_up_processed_slices(in_three_batches, backlog_dir):
    result = in_three_batches(streams.stream_warm_start)
    assert_matches_sql(result, streams.STREAM_WARM_START_SQL, backlog_dir)


def test_event_windows_clean_up_processed_slices(in_three_batches, backlog_dir):
    result = in_three_batches(streams.stream_event_windows)
    assert_matches_sql(result, streams.STREAM_EVENT_WINDOWS_SQL, backlog_dir)


def test_sliding_windows_clean_up_processed_slices(in_three_batches, backlog_dir):
    result = in_three_batches(streams.stream_sliding_windows)
    assert_matches_sql(result, streams.STREAM_SLIDING_WINDOWS_SQL, backlog_dir)


def test_silent_symbols_state_partitions_do_not_grow_with_shuffle_partitions(
    spark, backlog_dir, wide_shuffles, most_tasks
):
    result = streams.stream_silent_symbols(spark, backlog_dir)
    assert most_tasks() == 32
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert_matches_sql(result, streams.STREAM_SILENT_SYMBOLS_SQL, backlog_dir)


def test_open_windows_are_preserved_when_state_partition_config_changes(
    spark, tmp_path, wide_shuffles
):
    input_dir = StreamInputDir(tmp_path, "trades")
    locations = Locations.under(f"{tmp_path}/job")
    for run_index, num_partitions in enumerate((3, 2)):
        spark.conf.set(STATE_PARTITIONS_CONF, num_partitions)
        input_dir.deliver(
            [
                trade(10 * run_index + i, f"S{i}", 1.0, MIDNIGHT_MS + run_index)
                for i in range(10)
            ]
        )
        job = windows.sliding_windows_job(spark, input_dir.source, locations).catch_up()
    assert_rows_equal(
        job.finish().read("price_aggregates").select("trade_count"), [(2,)] * 30
    )
    assert (
        len(list(Path(locations.checkpoint).glob("price_aggregates/state/0/[0-9]*")))
        == 3
    )


def test_warm_start_limits_task_count_when_reading_many_window_files(
    spark, odd_dir, tmp_path, most_tasks
):
    shutil.copytree(
        odd_dir,
        tmp_path,
        ignore=shutil.ignore_patterns("trades.parquet"),
        dirs_exist_ok=True,
    )
    trades = [
        trade(day, "A", 97.0 + day % 2 * 16, MIDNIGHT_MS + day * 24 * HOUR)
        for day in range(40)
    ]
    pq.write_table(to_arrow_table("trades", trades), tmp_path / "trades.parquet")
    result = streams.stream_warm_start(spark, str(tmp_path))
    assert most_tasks() <= 2 * spark.sparkContext.defaultParallelism
    assert_matches_sql(result, streams.STREAM_WARM_START_SQL, str(tmp_path))


def test_event_windows_limit_task_count_when_writing_slices(
    spark, backlog_dir, in_three_batches, wide_shuffles, most_tasks
):
    spark.conf.set(STATE_PARTITIONS_CONF, 2)
    result = in_three_batches(streams.stream_event_windows)
    assert most_tasks() <= 3 * 2
    assert_matches_sql(result, streams.STREAM_EVENT_WINDOWS_SQL, backlog_dir)


def test_sliding_window_batch_size_is_derived_from_state_partitions(
    spark, backlog_dir, in_three_batches, wide_shuffles, most_tasks, monkeypatch
):
    spark.conf.unset(BATCH_ROWS_CONF)
    spark.conf.set(STATE_PARTITIONS_CONF, 2)
    monkeypatch.setattr("tickloom.streaming.relay.TASK_ROWS", 12_500)
    result = in_three_batches(streams.stream_sliding_windows)
    assert most_tasks() <= 3 * 2
    assert_matches_sql(result, streams.STREAM_SLIDING_WINDOWS_SQL, backlog_dir)


def test_dedup_within_batch_uses_one_task_per_state_partition(spark, wide_shuffles):
    spark.conf.set(STATE_PARTITIONS_CONF, 2)
    deduplicated = dedup.deduplicate_within_batch(
        spark.range(3).union(spark.range(3)), ["id"]
    )
    assert deduplicated.rdd.getNumPartitions() == 2
    assert_rows_equal(deduplicated, [(0,), (1,), (2,)])
