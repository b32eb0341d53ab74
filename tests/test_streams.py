"""Streaming jobs produce the same results regardless of input batching and restarts."""

import math
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import plain
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.odd_market import HOT
from tests.support.tables import (
    MIDNIGHT_MS,
    WINDOW_MS,
    StreamInputDir,
    create_df,
    group_rows,
    make_archive_record,
    read_table_rows,
    trade,
)
from tests.support.wire import FrameReader, make_frame
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.jobs.exports import export_trades
from tickloom.jobs.intake import read_accepted, land_trades
from tickloom.jobs.reports import refresh_daily_report
from tickloom.operators.daily import summarize_archive
from tickloom.operators.topic_audit import reconcile_alerts, find_offset_runs
from tickloom.operators.wire import POSITION_COLUMNS
from tickloom.plans import streams
from tickloom.plans.feed import FEED_REJECTS_SQL
from tickloom.schemas import TRADE_LOG, WINDOW_ARCHIVE
from tickloom.settings import SpikeSettings
from tickloom.sources.streams import FolderSource
from tickloom.sources.tables import load_registry, read_table
from tickloom.streaming import (
    alerts,
    dedup,
    feed,
    landing,
    reaction,
    silence,
    ticker,
    wall_clock,
    windows,
)
from tickloom.streaming.job import Locations, run_live
from tickloom.streaming.relay import BATCH_ROWS_CONF, Relay
from tickloom.streaming.state import state_defaults

ARRIVAL_COLUMNS = {"feed_messages": "received_at", "output_log": "emitted_at"}


@pytest.fixture
def locations(tmp_path):
    return Locations.under(f"{tmp_path}/job")


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path, locations):
    """Run a job on an edge-case table split into time-overlapping files, restarting during the hot window."""

    def run(table, build_job, *job_args, before_restart=lambda job: None):
        arrival_col = ARRIVAL_COLUMNS.get(table, "arrived_at")
        rows = sorted(
            read_table_rows(odd_dir, table), key=lambda row: getattr(row, arrival_col)
        )
        split_index = 3 + sum(
            getattr(row, arrival_col) < MIDNIGHT_MS * 1000 + 7000 for row in rows
        )
        input_dir = StreamInputDir(tmp_path, table, batch_limit=1)
        input_dir.deliver(rows[:split_index:2])
        input_dir.deliver(rows[1:split_index:2])
        before_restart(
            build_job(spark, input_dir.source, *job_args, locations).catch_up()
        )
        input_dir.deliver(rows[split_index:])
        return build_job(
            spark, replace(input_dir.source, batch_limit=None), *job_args, locations
        ).finish()

    return run


def expected_published_frames(data_dir):
    return [
        (
            row.message_id,
            element_no,
            fields[0],
            make_frame(2, fields[0]),
            make_frame(1, *fields),
        )
        for row in read_table_rows(data_dir, "feed_messages")
        for element_no, fields in enumerate(
            plain.take_complete_prefix(plain.parse_message(row.raw_text)[1])
        )
    ]


def expected_landed_records(data_dir, topic):
    reader = FrameReader(data_dir)
    return [
        (
            row.partition_id,
            row.log_offset,
            row.emitted_at // 1000 // WINDOW_MS * WINDOW_MS,
            *fields,
        )
        for row in set(read_table_rows(data_dir, "output_log"))
        if row.topic == topic and (fields := reader.read(row.record_value, topic)[2])
    ]


def expected_notifications(data_dir):
    thresholds = {
        row.symbol: row.threshold_pct
        for row in read_table_rows(data_dir, "instruments")
    }
    for symbol, rows in group_rows(
        plain.arrival_windows(read_table_rows(data_dir, "trades")),
        lambda row: row.symbol,
    ).items():
        last_sent, suppressed = -math.inf, 0
        for alert in plain.alerts(
            rows,
            (
                2.0
                if thresholds.get(symbol) is None or math.isnan(thresholds[symbol])
                else thresholds[symbol]
            ),
        ):
            if alert.bucket_ms - last_sent < 5 * MINUTE:
                suppressed += 1
            else:
                yield symbol, alert.bucket_ms, alert.change_percent, suppressed
                last_sent, suppressed = alert.bucket_ms, 0


def expected_on_time_trades(data_dir, max_delay_ms):
    trades = plain.filter_valid_trades(read_table_rows(data_dir, "trades"))
    return [
        row
        for row in trades
        if -MINUTE <= row.arrived_at // 1000 - row.trade_ms <= max_delay_ms
    ]


def assert_trades_deduplicated(deduplicated_df, data_dir):
    trades_by_key = group_rows(
        expected_on_time_trades(data_dir, HOUR), lambda row: row[1:5]
    )
    rows = collect_sorted_rows(
        deduplicated_df.select("symbol", "price", "volume", "trade_ms", "record_id")
    )
    assert sorted(row[:4] for row in rows) == sorted(trades_by_key)
    assert all(
        row.record_id in [candidate.record_id for candidate in trades_by_key[row[:4]]]
        for row in rows
    )


def assert_contiguous_offsets(topic_df):
    records = sorted(
        collect_sorted_rows(topic_df),
        key=lambda row: (row.arrived_at, row.message_id, row.element_no),
    )
    assert len({(row.symbol, row.partition_id) for row in records}) == len(
        {row.symbol for row in records}
    )
    for rows in group_rows(records, lambda row: row.partition_id).values():
        assert [row.log_offset for row in rows] == list(range(len(rows)))


def count_state_rows(spark, locations, table, **options):
    """Count the keys in the state store of the query that writes the given table."""
    with state_defaults(spark):
        return (
            spark.read.format("statestore")
            .load(f"{locations.checkpoint}/{table}", **options)
            .count()
        )


def delete_last_commit(job, table):
    """Delete the last batch's commit file to simulate a crash just before the commit."""
    checkpoint = Path(job.locations.checkpoint, table)
    last_batch_id = max(int(file.name) for file in checkpoint.glob("offsets/[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_publisher(spark, sample_dir):
    assert_rows_equal(
        streams.feed_publish_stream(spark, sample_dir),
        expected_published_frames(sample_dir),
    )


def test_publisher_resumes_and_records_failed_messages(interrupted, odd_dir):
    job = interrupted("feed_messages", feed.publish_job)
    assert_rows_equal(
        job.read("trades").drop(*POSITION_COLUMNS, "arrived_at"),
        expected_published_frames(odd_dir),
    )
    assert_contiguous_offsets(job.read("trades"))
    parsed = [
        (row, *plain.parse_message(row.raw_text))
        for row in read_table_rows(odd_dir, "feed_messages")
    ]
    failed = [
        row
        for row, error, elements in parsed
        if error or any(None in fields for fields in elements)
    ]
    assert_rows_equal(job.read("errors").drop("element_no", "reason"), failed)


def test_landing_accepts_all_basket_topic_records(spark, sample_dir, tmp_path):
    basket_symbols = {
        row.symbol
        for row in read_table_rows(sample_dir, "instruments")
        if row.in_basket
    }
    topic_df = streams.basket_topic_stream(spark, sample_dir)
    expected = [
        row for row in expected_published_frames(sample_dir) if row[2] in basket_symbols
    ]
    assert_rows_equal(topic_df.drop(*POSITION_COLUMNS, "arrived_at"), expected)
    assert_contiguous_offsets(topic_df)
    assert (
        read_accepted(
            land_trades(topic_df, load_registry(spark, sample_dir), str(tmp_path))
        ).count()
        == len(expected)
        > 0
    )


def test_detector(spark, sample_dir):
    expected = plain.arrival_windows(plain.read_logged_trades(sample_dir))
    alerts_by_window = {
        row[:2]: (row.prev_avg_price, row.change_percent)
        for row in plain.alerts(expected)
    }
    expected = [
        (*row, *alerts_by_window.get(row[:2], (None, None))) for row in expected
    ]
    assert_rows_equal(streams.window_alert_stream(spark, sample_dir), expected)


def test_detector_restores_open_windows_and_previous_averages(
    spark, interrupted, odd_dir, tmp_path
):
    job = interrupted(
        "trade_log", alerts.topic_alerts_job, load_registry(spark, odd_dir)
    )
    trades = plain.filter_valid_trades(plain.read_logged_trades(odd_dir))
    assert_rows_equal(job.read("price_aggregates"), plain.arrival_windows(trades))
    assert_rows_equal(job.read("alerts"), plain.alerts(plain.arrival_windows(trades)))
    assert job.read("quarantine").count() == len(
        read_table_rows(odd_dir, "trade_log")
    ) - len(trades)
    archive_df = FolderSource(
        job.table("price_aggregates").location, WINDOW_ARCHIVE
    ).snapshot(spark)
    report_df = summarize_archive(archive_df)
    assert_rows_equal(
        refresh_daily_report(archive_df, f"{tmp_path}/report")
        .read()
        .select(report_df.columns),
        report_df,
    )


@pytest.mark.parametrize("batch_limit", [1, 2, None])
def test_partitioned_topic_windows_are_independent_of_batch_size(
    spark, odd_dir, locations, batch_limit
):
    exported = export_trades(
        read_table(spark, odd_dir, "trades"), f"{locations.output}/exported"
    )
    topic_source = FolderSource(
        str(Path(exported.folders[0]).parent), TRADE_LOG, batch_limit
    )
    job = alerts.topic_alerts_job(
        spark, topic_source, load_registry(spark, odd_dir), locations
    ).finish()
    expected = plain.arrival_windows(read_table_rows(odd_dir, "trades"))
    assert_rows_equal(job.read("price_aggregates"), expected)
    assert_rows_equal(job.read("alerts"), plain.alerts(expected))
    source_logs = [
        log
        for log in Path(locations.checkpoint).glob("*/sources/*/0")
        if "exported" in log.read_text()
    ]
    assert len(source_logs) == 1


def test_detector_publishes_results_as_frames(spark, odd_dir):
    closed_windows = plain.arrival_windows(plain.read_logged_trades(odd_dir))
    expected = [("price_aggregates", 3, row) for row in closed_windows] + [
        ("alerts", 4, row) for row in plain.alerts(closed_windows)
    ]
    reader = FrameReader(odd_dir)
    log_df = streams.output_publish_stream(spark, odd_dir)
    assert reconcile_alerts(log_df, load_registry(spark, odd_dir)).isEmpty()
    assert {
        (row.first_offset, *row[-2:])
        for row in collect_sorted_rows(find_offset_runs(log_df))
    } == {(0, 0, None)}
    decoded = [
        (row.topic, *reader.read(row.record_value, row.topic))
        for row in collect_sorted_rows(log_df)
    ]
    assert_rows_equal(
        [(topic, schema_id, *fields) for topic, _, schema_id, fields in decoded],
        [
            (topic, schema_id, row.symbol, *row[2:])
            for topic, schema_id, row in expected
        ],
    )


def test_live_system_resumes(spark, interrupted, odd_dir):
    system = interrupted(
        "feed_messages", feed.live_system, read_table(spark, odd_dir, "instruments")
    )
    assert_matches_sql(
        system.detector.read("alerts"), streams.FEED_TO_ALERTS_STREAM_SQL, odd_dir
    )
    rejected_df = system.publisher.read("quarantine").select(
        "message_id", "element_no", "reason", "bad_field"
    )
    assert_matches_sql(rejected_df, FEED_REJECTS_SQL, odd_dir)


def test_landing(spark, sample_dir):
    aggregate_rows = [
        ("price_aggregates", *row, *[None] * 3)
        for row in expected_landed_records(sample_dir, "price_aggregates")
    ]
    alert_rows = [
        ("alerts", *row[:5], *[None] * 6, *row[5:])
        for row in expected_landed_records(sample_dir, "alerts")
    ]
    assert_rows_equal(
        streams.output_topic_landing(spark, sample_dir), aggregate_rows + alert_rows
    )


def test_landing_deduplicates_records_redelivered_out_of_order(
    spark, odd_dir, tmp_path, locations
):
    input_dir = StreamInputDir(tmp_path, "output_log")
    rows = read_table_rows(odd_dir, "output_log")
    for batch in (rows[1::2], rows):
        input_dir.deliver(batch)
        job = landing.output_landing_job(
            spark, input_dir.source, load_registry(spark, odd_dir), locations
        ).catch_up()
    expected = {
        topic: expected_landed_records(odd_dir, topic)
        for topic in landing.OUTPUT_TOPICS
    }
    for topic, records in expected.items():
        assert_rows_equal(job.read(topic), records)
    assert job.read("quarantine").count() == len(set(rows)) - sum(
        map(len, expected.values())
    )


def test_starting_at_latest_skips_backlog_only_on_first_run(spark, tmp_path, locations):
    input_dir = StreamInputDir(tmp_path, "trades")
    input_dir.deliver(
        [trade(1, "A", 1.0, MIDNIGHT_MS), trade(2, "A", 2.0, MIDNIGHT_MS + WINDOW_MS)]
    )
    alerts.trade_alerts_job(
        spark, input_dir.source, locations, start="latest"
    ).catch_up()
    input_dir.deliver(
        [
            trade(3, "A", 4.0, MIDNIGHT_MS + WINDOW_MS + 1),
            trade(4, "A", 8.0, MIDNIGHT_MS + HOUR),
        ]
    )
    job = alerts.trade_alerts_job(
        spark, input_dir.source, locations, start="latest"
    ).finish()
    assert_rows_equal(
        job.read("alerts").select("prev_avg_price", "curr_avg_price"), [(4.0, 8.0)]
    )


def test_checkpoint_rejects_changed_window_length(spark, tmp_path, locations):
    source = StreamInputDir(tmp_path, "trades").source
    alerts.trade_alerts_job(spark, source, locations)
    alerts.trade_alerts_job(spark, source, locations, SpikeSettings(threshold_pct=5.0))
    with pytest.raises(ValueError, match="window_ms=30000"):
        alerts.trade_alerts_job(
            spark, source, locations, SpikeSettings(window_seconds=10)
        )


def test_windows_wait_for_allowed_lateness_and_assign_late_rows_to_open_window(
    spark, tmp_path, locations
):
    input_dir = StreamInputDir(tmp_path, "trades")
    job = alerts.trade_alerts_job(
        spark, replace(input_dir.source, disorder_ms=MINUTE), locations
    )
    input_dir.deliver([trade(1, "A", 1.0, MIDNIGHT_MS + MINUTE)])
    job.catch_up()
    input_dir.deliver(
        [trade(2, "A", 2.0, MIDNIGHT_MS), trade(3, "A", 3.0, MIDNIGHT_MS - HOUR)]
    )
    aggregates_df = (
        job.finish()
        .read("price_aggregates")
        .select("bucket_ms", "window_start", "avg_price")
    )
    assert_rows_equal(
        aggregates_df,
        [
            (MIDNIGHT_MS, MIDNIGHT_MS - HOUR, 2.5),
            (MIDNIGHT_MS + MINUTE, MIDNIGHT_MS + MINUTE, 1.0),
        ],
    )


def test_live_basket_messages_raise_alert_without_later_trade(
    spark, odd_dir, tmp_path, locations
):
    def make_message(message_id, symbol, price, received_ms):
        """Build a synthetic feed message containing one trade."""
        return (
            message_id,
            0,
            received_ms * 1000,
            f'{{"type":"trade","data":[{{"s":"{symbol}","p":{price},"v":1,"t":1}}]}}',
        )

    def poll_for_alert():
        assert time.monotonic() < deadline
        if late_messages and not detector.read("price_aggregates").isEmpty():
            input_dir.deliver([late_messages.pop()])
        return not detector.read("alerts").isEmpty()

    input_dir = StreamInputDir(tmp_path, "feed_messages")
    registry = load_registry(spark, odd_dir)
    instruments_df = read_table(spark, odd_dir, "instruments")
    publisher = feed.publish_job(
        spark,
        input_dir.source,
        Locations.under(f"{tmp_path}/feed"),
        registry,
        instruments=instruments_df,
    )
    topic_source = FolderSource(publisher.table("trades").location, TRADE_LOG)
    detector = alerts.topic_alerts_job(
        spark, topic_source, registry, locations, SpikeSettings(window_seconds=1)
    )
    input_dir.deliver(
        [
            make_message(1, HOT, 100, MIDNIGHT_MS),
            make_message(2, "UNLISTED", 1, MIDNIGHT_MS),
        ]
    )
    late_messages = [make_message(3, HOT, 110, MIDNIGHT_MS - 2000)]
    deadline = time.monotonic() + 180
    run_live(publisher, detector, pause_seconds=0, until=poll_for_alert)
    assert_rows_equal(
        detector.read("alerts").select("symbol", "bucket_ms", "change_percent"),
        [(HOT, MIDNIGHT_MS + 1000, 10.0)],
    )
    assert detector.read("price_aggregates").count() == 2


def test_warm_start_reads_archive_only_on_first_run(spark, tmp_path, locations):
    def build_job(archived_price):
        archive_df = create_df(
            spark,
            "window_archive",
            [make_archive_record(0, symbol, archived_price, 0) for symbol in "AB"],
        )
        return alerts.warm_start_job(spark, input_dir.source, archive_df, locations)

    input_dir = StreamInputDir(tmp_path, "trades")
    input_dir.deliver([trade(1, "A", 2.0, MIDNIGHT_MS)])
    build_job(1.0).finish()
    input_dir.deliver(
        [
            trade(record_id, symbol, 3.0, MIDNIGHT_MS + WINDOW_MS)
            for record_id, symbol in enumerate("ABC", 2)
        ]
    )
    assert_rows_equal(
        build_job(500.0)
        .finish()
        .read("alerts")
        .select("symbol", "prev_avg_price", "curr_avg_price", "from_archive"),
        [("A", 1.0, 2.0, True), ("A", 2.0, 3.0, False), ("B", 1.0, 3.0, True)],
    )


def test_cooldown(spark, sample_dir):
    assert_rows_equal(
        streams.stream_alert_cooldown(spark, sample_dir),
        expected_notifications(sample_dir),
    )


def test_cooldowns_persist_across_restart(spark, interrupted, odd_dir):
    job = interrupted(
        "trades", alerts.notification_job, read_table(spark, odd_dir, "instruments")
    )
    assert_rows_equal(job.read("notifications"), expected_notifications(odd_dir))


def test_reactions_persist_across_restart(spark, interrupted, odd_dir):
    job = interrupted(
        "trades", reaction.reaction_job, read_table(spark, odd_dir, "instruments")
    )
    assert_matches_sql(
        job.read("reactions"), streams.STREAM_ALERT_REACTION_SQL, odd_dir
    )


def test_event_windows_count_all_admitted_trades_and_evict_closed_windows(
    spark, interrupted, odd_dir, locations
):
    job = interrupted("trades", windows.event_windows_job)
    assert_matches_sql(
        job.read("price_aggregates"), streams.STREAM_EVENT_WINDOWS_SQL, odd_dir
    )
    admitted_ids = {
        row.record_id for row in expected_on_time_trades(odd_dir, 10 * MINUTE)
    }
    rejected = [
        row
        for row in read_table_rows(odd_dir, "trades")
        if row.record_id not in admitted_ids
    ]
    assert_rows_equal(job.read("not_admitted").drop("reason"), rejected)
    assert count_state_rows(spark, locations, "price_aggregates") <= 1


def test_rejects_trade_for_window_closed_by_finish(spark, tmp_path, locations):
    input_dir = StreamInputDir(tmp_path, "trades")
    for trade_times in ([MIDNIGHT_MS], [MIDNIGHT_MS + 61_000, MIDNIGHT_MS + HOUR]):
        input_dir.deliver(
            [trade(trade_ms, "A", 1.0, trade_ms) for trade_ms in trade_times]
        )
        job = windows.event_windows_job(spark, input_dir.source, locations).finish()
    assert_rows_equal(
        job.read("price_aggregates").select("bucket_ms"),
        [(MIDNIGHT_MS,), (MIDNIGHT_MS + HOUR,)],
    )
    assert_rows_equal(
        job.read("not_admitted").select("trade_ms", "reason"),
        [(MIDNIGHT_MS + 61_000, "too_late")],
    )


def test_sliding_windows_resume(interrupted, odd_dir):
    job = interrupted("trades", windows.sliding_windows_job)
    assert_matches_sql(
        job.read("price_aggregates"), streams.STREAM_SLIDING_WINDOWS_SQL, odd_dir
    )


def test_dedup(spark, sample_dir):
    assert_trades_deduplicated(
        streams.stream_trade_dedup(spark, sample_dir), sample_dir
    )


def test_dedup_resumes_and_retains_only_last_hour_of_state(
    spark, interrupted, odd_dir, locations
):
    deduplicated_df = interrupted("trades", dedup.trade_dedup_job).read("clean_trades")
    assert_trades_deduplicated(deduplicated_df, odd_dir)
    trade_times = [row.trade_ms for row in collect_sorted_rows(deduplicated_df)]
    assert count_state_rows(spark, locations, "clean_trades") == sum(
        trade_ms >= max(trade_times) - HOUR - MINUTE for trade_ms in trade_times
    )


def test_backlog_is_processed_in_bounded_batches_across_restart(
    spark, tmp_path, locations, monkeypatch, request
):
    def fail_on_second_slice(relay, name):
        if name.endswith("1"):
            raise InterruptedError
        original_hand_on(relay, name)

    spark.conf.set(BATCH_ROWS_CONF, 250)
    request.addfinalizer(lambda: spark.conf.unset(BATCH_ROWS_CONF))
    input_dir = StreamInputDir(tmp_path, "trades")
    original_hand_on = Relay.hand_on
    input_dir.deliver(
        [
            trade(record_id, "A", 1.0, MIDNIGHT_MS + record_id * 7919 % 1000 * MINUTE)
            for record_id in range(1000)
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Relay, "hand_on", fail_on_second_slice)
        dedup.trade_dedup_job(spark, input_dir.source, locations).finish()
    assert (
        dedup.trade_dedup_job(spark, input_dir.source, locations)
        .finish()
        .read("clean_trades")
        .count()
        == 1000
    )
    commits = Path(locations.checkpoint, "clean_trades/commits").glob("[0-9]*")
    assert (
        max(
            count_state_rows(spark, locations, "clean_trades", batchId=commit.name)
            for commit in commits
        )
        < 400
    )


def test_ticker_board_survives_compaction_and_batch_replay(interrupted, odd_dir):
    def compact_and_crash(job):
        ticker.compact_board(job)
        delete_last_commit(job, "board")

    job = interrupted("trades", ticker.ticker_job, before_restart=compact_and_crash)
    assert_matches_sql(
        ticker.read_board(job), streams.STREAM_TICKER_UPSERT_SQL, odd_dir
    )


def test_silences_persist_across_restart(interrupted, odd_dir):
    job = interrupted("trades", silence.silence_job)
    assert_matches_sql(
        silence.read_silences(job), streams.STREAM_SILENT_SYMBOLS_SQL, odd_dir
    )
    silences = collect_sorted_rows(silence.read_silences(job))
    expected = [
        (row.symbol, "silent", row.last_seen_at, row.last_seen_at + 15 * MINUTE * 1000)
        for row in silences
    ]
    expected += [
        (row.symbol, "resumed", row.last_seen_at, row.resumed_at)
        for row in silences
        if row.resumed_at
    ]
    assert_rows_equal(job.read("notices"), expected)


def test_silence_is_detected_before_symbol_resumes_trading(spark, tmp_path, locations):
    def run_and_read_notices(*trades):
        input_dir.deliver(trades)
        return (
            silence.silence_job(spark, input_dir.source, locations)
            .finish()
            .read("notices")
            .select("symbol", "notice")
        )

    input_dir = StreamInputDir(tmp_path, "trades")
    active_trades = [
        trade(0, "BUSY", 1.0, MIDNIGHT_MS + minute * MINUTE) for minute in (0, 10, 20)
    ]
    assert_rows_equal(
        run_and_read_notices(trade(0, "STILL", 1.0, MIDNIGHT_MS), *active_trades),
        [("STILL", "silent")],
    )
    resuming_trade = trade(0, "STILL", 1.0, MIDNIGHT_MS + 25 * MINUTE)
    assert_rows_equal(
        run_and_read_notices(resuming_trade),
        [("STILL", "silent"), ("STILL", "resumed")],
    )


def test_wall_clock_closes_windows_without_new_trades(spark, tmp_path, locations):
    input_dir = StreamInputDir(tmp_path, "trades")
    settings = SpikeSettings(window_seconds=1)
    for prices in ([99.0, 101.0, math.nan], [110.0]):
        input_dir.deliver([trade(0, "A", price, 0) for price in prices])
        job = wall_clock.run_until_drained(
            wall_clock.wall_clock_job(spark, input_dir.source, locations, settings), 1
        )
        delete_last_commit(job, "price_aggregates")
    assert_rows_equal(
        job.read("price_aggregates").select("avg_price", "trade_count"),
        [(100.0, 2), (110.0, 1)],
    )
    assert_rows_equal(job.read("alerts").select("change_percent"), [(10.0,)])


def test_stored_trades_fill_two_wall_clock_windows_and_raise_alerts(spark, odd_dir):
    rows = collect_sorted_rows(
        streams.stream_wall_clock_windows(
            spark, odd_dir, SpikeSettings(window_seconds=1)
        )
    )
    assert len({row.bucket_ms for row in rows}) == 2 and any(
        row.change_percent for row in rows
    )
    assert sum(row.trade_count for row in rows) == len(
        plain.filter_valid_trades(read_table_rows(odd_dir, "trades"))
    )


def test_run_until_drained_waits_for_batch_that_crosses_window_boundary():
    def make_progress(input_rows, start_time, max_event_time, watermark):
        start_time, max_event_time, watermark = (
            f"2999-01-01T00:{mm_ss}Z"
            for mm_ss in (start_time, max_event_time, watermark)
        )
        event_time_stats = {"max": max_event_time, "watermark": watermark}
        return Mock(
            timestamp=start_time,
            eventTime=event_time_stats,
            sources=[Mock(numInputRows=input_rows)],
        )

    pending_progress = [
        make_progress(
            5, start_time="00:29.9", max_event_time="00:30.1", watermark="00:00"
        ),
        make_progress(
            0, start_time="00:31", max_event_time="00:31", watermark="00:30.1"
        ),
        make_progress(0, start_time="01:01", max_event_time="01:01", watermark="01:00"),
    ]
    query = Mock(recentProgress=[])
    query.awaitTermination.side_effect = lambda _: query.recentProgress.append(
        pending_progress.pop(0)
    )
    wall_clock.run_until_drained(Mock(start=lambda _: [query, Mock()]))
    assert not pending_progress
