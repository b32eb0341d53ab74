"""Tests that batch jobs are idempotent, handle out-of-order loads and interruptions, and skip unaffected partitions."""

import csv
import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_rows_equal
from tests.support.tables import (
    MIDNIGHT_MS,
    WINDOW_MS,
    create_df,
    make_archive_record,
    trade,
)
from tests.support.wire import make_frame
from tickloom.functions.clock import DAY, HOUR, day_start_millis, utc
from tickloom.jobs import aggregates, exports, intake, replay, reports
from tickloom.settings import SpikeSettings
from tickloom.sources.store import Table
from tickloom.sources.tables import load_registry, read_table

TODAY = date(2025, 3, 9)
YESTERDAY = date(2025, 3, 8)


def make_feed_message(message_id, price, timestamp_ms):
    """Build a synthetic feed message containing one trade."""
    return (
        message_id,
        0,
        timestamp_ms * 1000,
        f'{{"type":"trade","data":[{{"s":"A","p":{price},"v":1,"t":{timestamp_ms}}}]}}',
    )


def partitions(table):
    return sorted(
        folder.split("/write=")[1].split("/", 1)[1] for folder in table.folders
    )


def test_ingest_adds_only_new_messages(spark, tmp_path):
    messages = [
        make_feed_message(1, 5, MIDNIGHT_MS - 1),
        make_feed_message(2, "NaN", MIDNIGHT_MS),
        make_feed_message(3, 6, MIDNIGHT_MS),
    ]
    loads = [messages[:2], messages, messages]
    tables = [
        intake.ingest_feed(create_df(spark, "feed_messages", load), str(tmp_path))
        for load in loads
    ]
    assert [table.version for table in tables] == [1, 2, 2]
    assert_rows_equal(
        intake.read_accepted(tables[-1]).select("message_id", "price"),
        [(1, 5.0), (3, 6.0)],
    )
    assert_rows_equal(
        intake.read_quarantined(tables[-1]).select("message_id", "reason", "bad_field"),
        [(2, "bad_element", "p")],
    )
    assert partitions(tables[-1]) == [
        f"section=accepted/day={YESTERDAY}",
        f"section=accepted/day={TODAY}",
        f"section=quarantine/day={TODAY}",
    ]


def test_overlapping_topic_loads_are_deduplicated(spark, odd_dir, tmp_path):
    valid_frame = make_frame(1, "A", 1.0, 2.0, 3)
    registry = load_registry(spark, odd_dir)
    log = [
        (0, offset, None, value, offset * DAY * 1000)
        for offset, value in enumerate([valid_frame, valid_frame[:-1], valid_frame])
    ]
    for load in (log[1:] * 2, log[:2], log):
        table = intake.land_trades(
            create_df(spark, "trade_log", load), registry, str(tmp_path)
        )
    assert_rows_equal(
        intake.read_accepted(table).select("log_offset", "symbol"), [(0, "A"), (2, "A")]
    )
    assert_rows_equal(
        intake.read_quarantined(table).select("record_value", "frame_status"),
        [(valid_frame[:-1], "bad_body")],
    )


def test_bad_tick_filter_accepts_or_quarantines_every_valid_trade(spark, tmp_path):
    trades = [
        trade(record_id, "A", price, 0)
        for record_id, price in enumerate([100.0, 101.0, 99.0, 105.0, 10.0, None])
    ]
    table = intake.filter_bad_ticks(create_df(spark, "trades", trades), str(tmp_path))
    assert_rows_equal(
        intake.read_accepted(table).select("record_id"), [(0,), (1,), (2,), (3,)]
    )
    assert_rows_equal(
        intake.read_quarantined(table).select("record_id", "median_price"), [(4, 100.0)]
    )


def test_backfill_overwrites_one_partition_even_with_no_alerts(spark, tmp_path):
    prices = {-3 * DAY: 50.0, -2 * DAY: 100.0, 0: 101.5, WINDOW_MS: 110.0, DAY: 200.0}
    trades = [
        trade(0, "A", price, MIDNIGHT_MS + offset_ms)
        for offset_ms, price in prices.items()
    ]
    initial_table = aggregates.build_alerts(
        create_df(spark, "trades", trades), str(tmp_path)
    )
    other_partitions = [
        folder for folder in initial_table.folders if str(TODAY) not in folder
    ]

    for _ in range(2):
        table = aggregates.backfill_alerts(spark, str(tmp_path), TODAY, 1.0)
    expected = [(100.0, 2.0), (101.5, 1.0), (110.0, 1.0), (200.0, 2.0)]
    assert_rows_equal(table.read().select("curr_avg_price", "threshold_pct"), expected)
    assert (
        aggregates.backfill_alerts(spark, str(tmp_path), TODAY, 50.0).folders
        == other_partitions
    )


def test_backfill_supports_arbitrary_dates(spark, tmp_path):
    day = date(1999, 1, 1)
    trades = [
        trade(i, "A", price, day_start_millis(day) + i * WINDOW_MS)
        for i, price in enumerate([100.0, 101.5])
    ]
    aggregates.build_alerts(create_df(spark, "trades", trades), str(tmp_path))
    assert_rows_equal(
        aggregates.backfill_alerts(spark, str(tmp_path), day, 1.0).read().select("day"),
        [(day,)],
    )


def test_late_trades_merge_idempotently_into_event_date_partition(spark, tmp_path):
    def merge(load_id, *trades, **settings):
        return aggregates.merge_load(
            create_df(spark, "trades", trades), load_id, str(tmp_path), **settings
        )

    initial_table = merge(
        "first", trade(1, "A", 1.0, MIDNIGHT_MS - 1), trade(2, "A", 2.0, MIDNIGHT_MS)
    )
    for _ in range(2):
        table = merge(
            "late",
            trade(3, "A", 4.0, MIDNIGHT_MS - 9),
            trade(4, "B", 8.0, MIDNIGHT_MS - 9),
        )
    assert_rows_equal(
        aggregates.read_merged_windows(table).select(
            "symbol", "window_start", "avg_price", "trade_count", "load_count"
        ),
        [
            ("A", MIDNIGHT_MS - 9, 2.5, 2, 2),
            ("A", MIDNIGHT_MS, 2.0, 1, 1),
            ("B", MIDNIGHT_MS - 9, 8.0, 1, 1),
        ],
    )
    assert initial_table.folders[1] in table.folders
    with pytest.raises(ValueError, match="30 seconds"):
        merge("longer", window_seconds=60)


def test_compaction_preserves_trade_counts_and_quarantines_invalid_records(
    spark, tmp_path
):
    records = [
        make_archive_record(1, "A", 1.0, MIDNIGHT_MS - HOUR, trade_count=3),
        make_archive_record(2, "A", 5.0, MIDNIGHT_MS - WINDOW_MS),
    ]
    records += [
        make_archive_record(3, "A", 7.0, MIDNIGHT_MS),
        make_archive_record(4, "A", math.nan, 0),
        make_archive_record(5, "A", 1.0, 0, trade_count=0),
    ]
    archive_df = create_df(spark, "window_archive", records * 2)
    for _ in range(2):
        table = aggregates.compact_archive(archive_df, str(tmp_path), utc(2025, 3, 9))
    compacted_df = table.read().select(
        "day", "window_seconds", "avg_price", "trade_count"
    )
    assert_rows_equal(compacted_df, [(YESTERDAY, 3600, 2.0, 4), (TODAY, 30, 7.0, 1)])
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("record_id", "reason"),
        [(4, "not_finite"), (5, "no_trades")],
    )


def test_daily_report_writes_sorted_csv_and_overwrites_on_rerun(
    spark, tmp_path, capsys
):
    reports.write_daily_report(
        create_df(spark, "window_archive", [make_archive_record(0, "OLD", 1.0, 0)]),
        str(tmp_path),
    )
    closes = [("CALM", 0, 1.1), ("WILD", 0, 0.5), ("CALM", -DAY, 1.0)]
    records = [
        make_archive_record(i, symbol, (1.0, close)[i], MIDNIGHT_MS + offset_ms)
        for symbol, offset_ms, close in closes
        for i in (0, 1)
    ]
    table = reports.write_daily_report(
        create_df(spark, "window_archive", records), str(tmp_path)
    )
    files = sorted(Path(*table.folders).glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["trade_day"], row["mover_rank"], row["symbol"]) for row in rows] == [
        (str(YESTERDAY), "1", "CALM"),
        (str(TODAY), "1", "WILD"),
        (str(TODAY), "2", "CALM"),
    ]
    assert "WILD" in capsys.readouterr().out
    assert (
        spark.read.schema("symbol string")
        .csv(f"{tmp_path}/data")
        .filter("symbol = 'OLD'")
        .isEmpty()
    )


def test_refresh_rewrites_only_partitions_with_new_records(spark, tmp_path):
    initial_records = [
        make_archive_record(1, "A", 1.0, MIDNIGHT_MS - DAY),
        make_archive_record(2, "B", 1.0, MIDNIGHT_MS - DAY),
        make_archive_record(3, "A", 1.0, MIDNIGHT_MS),
    ]
    tomorrow_us = (MIDNIGHT_MS + DAY) * 1000
    late_records = [
        make_archive_record(
            record_id, symbol, 2.0, MIDNIGHT_MS - WINDOW_MS, stored_at=tomorrow_us
        )
        for record_id, symbol in enumerate("BC", 4)
    ]
    first, second, third = (
        reports.refresh_daily_report(
            create_df(spark, "window_archive", rows), str(tmp_path)
        )
        for rows in (
            initial_records,
            initial_records + late_records,
            initial_records + late_records,
        )
    )
    assert first.folders[1] in second.folders and third.folders == second.folders
    assert_rows_equal(
        reports.report_changes(third).select(
            "trade_day", "symbol", "mover_rank", "row_state"
        ),
        [
            (YESTERDAY, "B", 1, "updated"),
            (YESTERDAY, "A", 2, "kept"),
            (YESTERDAY, "C", 3, "inserted"),
        ]
        + [(TODAY, "A", 1, "kept")],
    )


def test_refresh_includes_records_at_watermark_and_rejects_null_stored_at(
    spark, tmp_path
):
    def refresh(*rows):
        return reports.refresh_daily_report(
            create_df(spark, "window_archive", rows), str(tmp_path)
        )

    first = make_archive_record(1, "A", 1.0, MIDNIGHT_MS)
    second = make_archive_record(2, "B", 1.0, MIDNIGHT_MS)
    refresh(first)
    assert_rows_equal(refresh(first, second).read().select("symbol"), [("A",), ("B",)])
    with pytest.raises(ValueError, match="no stored_at"):
        refresh(first, second._replace(stored_at=None))


def test_refresh_handles_initially_empty_archive(spark, tmp_path):
    for rows in ([], [make_archive_record(1, "A", 1.0, MIDNIGHT_MS)]):
        table = reports.refresh_daily_report(
            create_df(spark, "window_archive", rows), str(tmp_path)
        )
    assert_rows_equal(
        reports.report_changes(table).select("symbol", "row_state"), [("A", "inserted")]
    )


def test_replay_resumes_after_interruption_and_reruns_only_stages_affected_by_new_settings(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    prices = enumerate([100, 103, 110])
    messages_df = create_df(
        spark,
        "feed_messages",
        [
            make_feed_message(i, price, MIDNIGHT_MS + i * WINDOW_MS)
            for i, price in prices
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replay, "stored_alerts", interrupt)
        replay.replay_feed(messages_df, str(tmp_path))
    for threshold, alert_count in ((2.0, 2), (5.0, 1)):
        report_df = replay.replay_feed(
            messages_df, str(tmp_path), SpikeSettings(threshold_pct=threshold)
        ).read()
        assert_rows_equal(
            report_df.select("trade_count", "alert_count", "move_percent"),
            [(3, alert_count, 10.0)],
        )
    assert aggregates.aggregates_table(spark, str(tmp_path)).version == 1


def test_late_message_recomputes_its_partition_and_subsequent_alerts(spark, tmp_path):
    def run_replay(rows):
        report_df = replay.replay_feed(
            create_df(spark, "feed_messages", rows), str(tmp_path)
        ).read()
        windows_table = aggregates.aggregates_table(spark, str(tmp_path))
        return report_df, {
            *windows_table.folders,
            *aggregates.alerts_table(spark, str(tmp_path)).folders,
        }

    prices = {-DAY: 50, WINDOW_MS - DAY: 100, 0: 100, 2 * DAY: 110}
    messages = [
        make_feed_message(message_id, price, MIDNIGHT_MS + offset_ms)
        for message_id, (offset_ms, price) in enumerate(prices.items())
    ]
    _, folders_before = run_replay(messages)
    report_df, folders_after = run_replay(
        [messages[0], make_feed_message(9, 110, MIDNIGHT_MS + WINDOW_MS)]
    )
    assert_rows_equal(
        report_df.select("min_price", "trade_count", "alert_count"),
        [(50.0, 2, 1), (100.0, 2, 1), (110.0, 1, 0)],
    )
    unchanged_partitions = sorted(
        (Path(folder).parts[-4], Path(folder).name)
        for folder in folders_before & folders_after
    )
    assert unchanged_partitions == [
        ("alerts", "day=2025-03-08"),
        *(("price_aggregates", f"day=2025-03-{n:02d}") for n in (8, 11)),
    ]


def test_exported_files_are_in_contiguous_offset_order(
    spark, odd_dir, as_if_huge, tmp_path
):
    table = exports.export_trades(
        read_table(spark, odd_dir, "trades"), str(tmp_path), partitions=2
    )
    assert partitions(table) == ["partition_id=0", "partition_id=1"]
    for folder in table.folders:
        files = sorted(Path(folder).glob("*.parquet"))
        offsets = [
            offset
            for file in files
            for offset in pq.ParquetFile(file).read()["log_offset"].to_pylist()
        ]
        assert len(files) > 1 and offsets == list(range(len(offsets)))
