"""Tests for serializing frames with registry schemas and migrating them between schema versions."""

import math
import random
import struct

import pytest
from pyspark.errors import PySparkException

from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import create_df, read_table_rows
from tests.support.wire import FrameReader, make_frame, record_schema
from tickloom.functions.resolution import resolve_to_schema
from tickloom.jobs.intake import read_accepted, land_trades, read_quarantined
from tickloom.jobs.migration import migrate_trades
from tickloom.operators.wire import decode_trades, record_value, trade_key
from tickloom.plans import topics
from tickloom.sources.registry import Registry, parse_schema
from tickloom.sources.tables import load_registry

TRADE = {"symbol": "string", "price": "double", "volume": "double", "timestamp": "long"}
TRADE_COLUMNS = "symbol string, price double, volume double, trade_ms bigint"
FLAGS_TYPE = ["null", {"type": "array", "items": "string"}]


def create_registry(spark, *schemas):
    """Build a registry with the given schemas as ``trades-value`` versions 1, 2, ... and IDs 11, 12, ..."""
    rows = [
        (10 + version, "trades-value", version, schema_json)
        for version, schema_json in enumerate(schemas, start=1)
    ]
    return Registry.load(create_df(spark, "wire_schemas", rows))


def test_double_serialization_is_bit_exact(spark):
    rng = random.Random(5)
    numbers = [
        math.nextafter(2.0**exponent, toward)
        for exponent in range(-1074, 1024)
        for toward in (0, 2.0**exponent, math.inf)
    ]
    numbers += [
        number
        for (number,) in struct.iter_unpack("<d", rng.randbytes(40_000))
        if not math.isnan(number)
    ]
    rows = [
        ("A", number, -number, 0)
        for number in [*numbers, math.nextafter(math.inf, 0), math.inf]
    ]
    encoded_df = create_df(spark, TRADE_COLUMNS, rows).select(record_value("trades"))
    assert_rows_equal(encoded_df, [(make_frame(1, *row),) for row in rows])


def test_serialization_uses_registry_schema_and_id(spark):
    schema = record_schema(
        timestamp="long",
        venue="string",
        volume=["null", "double"],
        symbol="string",
        price="double",
        defaults={"venue": "?"},
    )
    df = create_df(spark, TRADE_COLUMNS, [("A", 1.0, 2.0, 3)])
    df = df.select(
        record_value("trades", create_registry(spark, schema, record_schema(**TRADE)))
    )
    assert_rows_equal(df, [(make_frame(11, 3, "?", 1, 2.0, "A", 1.0),)])


@pytest.mark.parametrize(
    "fields",
    [TRADE | {"price": "string"}, TRADE | {"venue": "string"}, {"symbol": "string"}],
)
def test_incompatible_schema_is_rejected(spark, fields):
    registry = create_registry(spark, record_schema(**fields))
    with pytest.raises(ValueError, match="schema 11"):
        record_value("trades", registry)
    with pytest.raises(ValueError, match="trades-key"):
        trade_key(registry)


def test_migration_preserves_readable_trades_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    reader = FrameReader(sample_dir)
    migrated_df = topics.trade_topic_migration(spark, sample_dir)
    before = [
        (row, *reader.read(row.record_value)[1:])
        for row in set(read_table_rows(sample_dir, "trade_log"))
    ]
    expected = [
        (*row[:2], old_schema_id, row.record_key, row.arrived_at, 140, *trade)
        for row, old_schema_id, trade in before
        if trade
    ]
    after = [
        (row, *reader.read(row.record_value)[1:])
        for row in collect_sorted_rows(migrated_df)
    ]
    assert_rows_equal(
        [
            (*row[:4], row.arrived_at, new_schema_id, *trade)
            for row, new_schema_id, trade in after
        ],
        expected,
    )
    rerun_table = migrate_trades(
        migrated_df.drop("source_schema_id"),
        load_registry(spark, sample_dir),
        3,
        str(tmp_path),
    )
    assert_rows_equal(
        read_accepted(rerun_table).drop("source_schema_id", "reason"),
        migrated_df.drop("source_schema_id"),
    )


def test_migration_normalizes_frames_and_quarantines_unresolvable_records(
    spark, tmp_path
):
    target_schema = record_schema(
        seq="long", flags=FLAGS_TYPE, **TRADE, defaults={"seq": -70, "flags": None}
    )
    registry = create_registry(
        spark,
        record_schema(**TRADE, flags=[*FLAGS_TYPE, "long"]),
        record_schema(**TRADE),
        target_schema,
    )
    values = [
        make_frame(12, "A", 1.0, math.inf, b"\x86\x80\x00", b"tail"),
        make_frame(11, "B", 1.0, 2.0, 3, 1, 1, "x", -1, 2, "y", 0),
        make_frame(11, "C", 1.0, 2.0, 3, 2, 5),
        None,
    ]
    log_df = create_df(
        spark,
        "trade_log",
        [(0, offset, None, value, 0) for offset, value in enumerate(values)] * 2,
    )
    table = migrate_trades(log_df, registry, 3, str(tmp_path))
    normalized_frames = [
        make_frame(13, -70, 0, "A", 1.0, math.inf, 3),
        make_frame(13, -70, 1, 2, "x", "y", 0, "B", 1.0, 2.0, 3),
    ]
    assert_rows_equal(
        read_accepted(table).select("log_offset", "record_value"),
        enumerate(normalized_frames),
    )
    quarantine_df = read_quarantined(table).select("record_value", "reason")
    assert_rows_equal(quarantine_df, [(values[2], "unresolvable"), (None, "missing")])


def test_narrow_types_are_promoted_and_unknown_fields_dropped():
    map_type = {"type": "map", "values": "int"}
    enum_type = {"type": "enum", "name": "Side", "symbols": ["BUY", "SELL"]}
    writer_schema = record_schema(
        a="int", b="float", gone="string", counts=map_type, side=enum_type
    )
    target_schema = record_schema(
        side=enum_type | {"symbols": ["SELL"]},
        counts=map_type,
        b="double",
        a=["null", "double"],
    )
    body = make_frame(0, 7, struct.pack("<f", 0.5), "x", 1, "k", 4, 0, 1)[5:]
    assert (
        resolve_to_schema(
            body, parse_schema(writer_schema), parse_schema(target_schema)
        )
        == make_frame(0, 0, 1, "k", 4, 0, 0.5, 1, 7.0)[5:]
    )


@pytest.mark.parametrize(
    "version_no, complaint",
    [(2, "because of venue"), (3, "no trade record is registered")],
)
def test_target_schema_must_be_registered_and_backward_compatible(
    spark, tmp_path, version_no, complaint
):
    registry = create_registry(
        spark, record_schema(**TRADE), record_schema(**TRADE, venue="string")
    )
    with pytest.raises(ValueError, match=complaint):
        migrate_trades(
            create_df(spark, "trade_log", []), registry, version_no, str(tmp_path)
        )


def test_record_exceeding_nesting_limit_gets_too_deep_status(spark):
    registry = create_registry(spark, record_schema(**TRADE, origin=["null", "Trade"]))
    nested_frames = [
        make_frame(11, *["A", 1.0, 2.0, 3, 1] * depth, "A", 1.0, 2.0, 3, 0)
        for depth in (50, 150)
    ]
    log_df = create_df(
        spark,
        "trade_log",
        [(0, offset, None, value, 0) for offset, value in enumerate(nested_frames)],
    )
    assert_rows_equal(
        decode_trades(log_df, registry).select("frame_status", "price"),
        [("ok", 1.0), ("too_deep", None)],
    )


def test_records_without_partition_and_offset_are_rejected(spark, tmp_path):
    log_df = create_df(
        spark, "trade_log", [(None, None, None, make_frame(11, "A", 1.0, 2.0, 3), 0)]
    )
    with pytest.raises(PySparkException, match="needs a partition_id"):
        land_trades(
            log_df, create_registry(spark, record_schema(**TRADE)), str(tmp_path)
        )
