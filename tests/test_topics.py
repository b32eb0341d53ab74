"""Test the queries over framed records against a plain-Python reference decoder."""

import math
from collections import Counter
from statistics import fmean, stdev

from tests.support import plain
from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import WINDOW_MS, group_rows, read_table_rows
from tests.support.wire import FrameReader, make_frame
from tickloom.plans import topics


def read_trade_log(data_dir):
    """Return the distinct trade log records with their decode status, schema ID and fields."""
    reader = FrameReader(data_dir)
    return [
        (row, *reader.read(row.record_value))
        for row in set(read_table_rows(data_dir, "trade_log"))
    ]


def read_published_records(data_dir, topic, record_type):
    """Return an output topic's record at the lowest log position per (symbol, window), sorted by that key."""
    reader, records_by_key = FrameReader(data_dir), {}
    for row in read_table_rows(data_dir, "output_log"):
        if row.topic == topic and (fields := reader.read(row.record_value, topic)[2]):
            key = fields[0], row.emitted_at // 1000 // WINDOW_MS * WINDOW_MS
            records_by_key.setdefault(key, record_type(*key, *fields[1:]))
    return [records_by_key[key] for key in sorted(records_by_key)]


def test_landing_keeps_distinct_decodable_records(spark, data_dir):
    expected = [
        (row.partition_id, row.log_offset, schema_id, *fields, row.arrived_at)
        for row, _, schema_id, fields in read_trade_log(data_dir)
        if fields
    ]
    assert_rows_equal(topics.trade_topic_landing(spark, data_dir), expected)


def test_frame_audit_counts_every_record(spark, data_dir):
    record_counts, byte_counts = Counter(), Counter()
    for row, status, schema_id, _ in read_trade_log(data_dir):
        key = plain.millis_to_date(row.arrived_at // 1000), schema_id, status
        record_counts[key] += 1
        byte_counts[key] += len(row.record_value or b"")
    assert_rows_equal(
        topics.frame_audit(spark, data_dir),
        [(*key, record_counts[key], byte_counts[key]) for key in record_counts],
    )


def test_key_audit(spark, data_dir):
    decoded = [
        (row.partition_id, row.record_key, fields[0])
        for row, *_, fields in read_trade_log(data_dir)
        if fields
    ]
    expected = []
    for partition, rows in group_rows(decoded, lambda row: row[0]).items():
        symbol_counts = Counter(symbol for _, _, symbol in rows)
        missing_keys = sum(key is None for _, key, _ in rows)
        mismatched_keys = sum(
            key not in (None, make_frame(2, symbol)) for _, key, symbol in rows
        )
        split_symbols = {
            symbol
            for other_partition, _, symbol in decoded
            if other_partition != partition
        } & set(symbol_counts)
        top_symbol = max(sorted(symbol_counts), key=symbol_counts.get)
        expected.append(
            (
                partition,
                len(rows),
                missing_keys,
                mismatched_keys,
                len(symbol_counts),
                len(split_symbols),
                top_symbol,
                symbol_counts[top_symbol] / len(rows),
            )
        )
    assert_rows_equal(topics.topic_key_audit(spark, data_dir), expected)


def test_upgrade_impact_lists_fields_missing_from_writer_schema(spark, data_dir):
    reader = FrameReader(data_dir)
    versions = {
        key: reader.schemas[key]["fields"]
        for key in reader.schemas
        if reader.subjects[key] == "trades-value"
    }
    counts = Counter(
        schema_id
        for _, _, schema_id, _ in read_trade_log(data_dir)
        if schema_id in versions
    )
    expected = []
    for reader_id, reader_fields in versions.items():
        for writer_id, count in counts.items():
            writer_fields = {field["name"] for field in versions[writer_id]}
            missing_fields = [
                field["name"]
                for field in reader_fields
                if field["name"] not in writer_fields and "default" not in field
            ]
            expected.append(
                (
                    reader_id,
                    writer_id,
                    count,
                    not missing_fields,
                    ",".join(missing_fields),
                )
            )
    assert_rows_equal(topics.schema_upgrade_impact(spark, data_dir), expected)


def test_alert_audit(spark, data_dir):
    recomputed = {
        row[:2]: row.change_percent
        for row in plain.alerts(
            read_published_records(data_dir, "price_aggregates", plain.Window)
        )
    }
    published = {
        row[:2]: row.change_percent
        for row in read_published_records(data_dir, "alerts", plain.Alert)
    }
    expected = [
        (*key, "missing", recomputed[key], None)
        for key in recomputed.keys() - published
    ]
    expected += [
        (*key, "unexpected", None, published[key])
        for key in published.keys() - recomputed
    ]
    mismatched_keys = (
        key
        for key in recomputed.keys() & published
        if math.isnan(published[key]) or abs(recomputed[key] - published[key]) > 1e-6
    )
    expected += [
        (*key, "different", recomputed[key], published[key]) for key in mismatched_keys
    ]
    assert_rows_equal(topics.published_alert_audit(spark, data_dir), expected)


def test_daily_report_from_topic(spark, data_dir):
    windows = [
        row
        for row in read_published_records(data_dir, "price_aggregates", plain.Window)
        if math.isfinite(sum(row[4:]))
    ]
    expected = []
    for key, rows in group_rows(
        windows, lambda row: (row.symbol, plain.millis_to_date(row.bucket_ms))
    ).items():
        *_, averages, lows, highs, volumes, counts = zip(*rows)
        stats = (
            len(rows),
            sum(counts),
            sum(volumes),
            stdev(averages) if len(rows) > 1 else None,
        )
        change_pct = (
            (averages[-1] - averages[0]) / averages[0] * 100 if averages[0] else None
        )
        expected.append(
            (*key, *stats, min(lows), max(highs), fmean(averages, counts), change_pct)
        )
    expected.sort(key=lambda row: (row[-1] is None, -abs(row[-1] or 0), row[0]))
    daily_groups = group_rows(expected, lambda row: row[1]).values()
    ranked = [
        (*row, rank) for rows in daily_groups for rank, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(topics.topic_daily_report(spark, data_dir), ranked)


def test_trade_export_assigns_partition_offsets_in_arrival_order(spark, data_dir):
    trades_by_id = {
        row.record_id: row
        for row in plain.filter_valid_trades(read_table_rows(data_dir, "trades"))
    }
    records = collect_sorted_rows(topics.trade_topic_export(spark, data_dir))
    partition_by_symbol = {
        trades_by_id[row.record_id].symbol: row.partition_id for row in records
    }
    assert len(set(partition_by_symbol.values())) >= 4 and set(
        partition_by_symbol.values()
    ) <= set(range(8))
    sorted_trades = sorted(
        trades_by_id.values(), key=lambda row: (row.arrived_at, row.record_id)
    )
    expected = [
        (
            row.record_id,
            partition,
            offset,
            make_frame(2, row.symbol),
            make_frame(1, *row[1:5]),
        )
        for partition, rows in group_rows(
            sorted_trades, lambda row: partition_by_symbol[row.symbol]
        ).items()
        for offset, row in enumerate(rows)
    ]
    assert_rows_equal(records, expected)


def test_output_export_encodes_aggregates_and_alerts_as_frames(spark, data_dir):
    records = plain.read_archive_records(data_dir)
    expected = [
        ("price_aggregates", row.record_id, make_frame(3, row.symbol, *row[3:10]))
        for row in records
    ]
    for history in group_rows(records, lambda row: row.symbol).values():
        for pair in zip(history, history[1:]):
            expected += [
                ("alerts", pair[1].record_id, make_frame(4, row.symbol, *row[2:]))
                for row in plain.alerts(pair)
            ]
    assert_rows_equal(topics.output_topic_export(spark, data_dir), expected)
