"""Tests for framed Avro records and schema resolution. The malformed frames are synthetic."""

import json
import math
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.odd_market import WIRE_SCHEMAS
from tests.support.tables import create_df
from tests.support.wire import make_frame, record_schema
from tickloom.functions.avro import decode_bodies
from tickloom.operators.wire import decode_trades, record_value, trade_key
from tickloom.settings import SchemaIds
from tickloom.sources.registry import Registry, find_incompatible_fields, parse_schema


def decode_to_list(
    writer_schema: str, reader_fields: dict[str, str], *frames: bytes
) -> list:
    bodies = pa.array([frame[5:] for frame in frames], pa.binary())
    return decode_bodies(
        bodies,
        np.ones(len(frames), int),
        {1: parse_schema(writer_schema)},
        reader_fields,
    ).to_pylist()


@pytest.fixture(scope="module")
def registry(spark):
    return Registry.load(
        create_df(
            spark, "wire_schemas", [*WIRE_SCHEMAS, (9, "trades-value", 9, "{no schema")]
        )
    )


def test_trade_encoding_matches_expected_bytes_and_round_trips(spark, registry):
    rng = random.Random(2)
    longs = [
        sign * 2**bit + delta
        for bit in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ] + [2**63 - 1, -(2**63)]
    doubles = [
        0.0,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        -1.5,
        0.1,
        math.inf,
        -math.inf,
        math.nan,
    ]
    strings = [
        "",
        "\x00",
        "a" * 63,
        "a" * 64,
        "\u00e9" * 32,
        "\U0001d54f",
        "b" * 8191,
        "b" * 8192,
    ]
    trades = [
        (rng.choice(strings), rng.choice(doubles), rng.choice(doubles), millis)
        for millis in longs
    ]
    trades_df = create_df(
        spark, "symbol string, price double, volume double, trade_ms bigint", trades
    ).repartition(2)
    records = trades_df.select(
        trade_key(SchemaIds(trade_key=2**32 - 1)), record_value("trades")
    )
    assert_rows_equal(
        records,
        [(make_frame(2**32 - 1, row[0]), make_frame(1, *row)) for row in trades],
    )
    assert_rows_equal(
        decode_trades(records, registry).select(trades_df.columns), trades
    )


def test_frame_status_identifies_each_decode_error(spark, registry):
    valid_frame = make_frame(1, "X", 1.0, 2.0, 3)
    cases = [
        (valid_frame, "ok"),
        (valid_frame + b"trailing", "ok"),
        (None, "missing"),
        (valid_frame[:4], "short"),
        (b"\x01" + valid_frame[1:], "bad_magic"),
        (make_frame(77, valid_frame[5:]), "unknown_schema"),
        (make_frame(2, "X"), "incompatible"),
        (make_frame(9, valid_frame[5:]), "incompatible"),
        (make_frame(260, "X", 1.0, 3), "incompatible"),
        (make_frame(1, 1, b"\xff", 1.0, 2.0, 3), "bad_body"),
        (make_frame(1, -1, 1.0, 2.0, 3), "bad_body"),
        (make_frame(1, 2**62, 1.0, 2.0, 3), "bad_body"),
        *((valid_frame[:end], "bad_body") for end in range(5, len(valid_frame))),
    ]
    records = create_df(spark, "record_value binary, expected string", cases)
    for row in collect_sorted_rows(decode_trades(records, registry)):
        assert (row.frame_status, row.symbol) == (
            row.expected,
            "X" if row.expected == "ok" else None,
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(), st.floats(allow_nan=False), st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=1,
    )
)
def test_arbitrary_record_batches_round_trip(records):
    field_types = {"text": "string", "real": "double", "whole": "long"}
    rows = decode_to_list(
        record_schema(**field_types),
        field_types,
        *(make_frame(1, *values) for values in records)
    )
    assert [tuple(row.values()) for row in rows] == records


@settings(deadline=None)
@given(st.lists(st.binary(max_size=30)))
def test_corrupt_records_do_not_affect_adjacent_records(random_bodies):
    schema = record_schema(
        extra=["null", {"type": "map", "values": {"type": "array", "items": "null"}}],
        text="string",
    )
    valid_frame = make_frame(1, 0, "kept")
    rows = decode_to_list(
        schema,
        {"text": "string"},
        valid_frame,
        *(make_frame(1, body) for body in random_bodies),
        valid_frame
    )
    assert rows[0] == rows[-1] == {"text": "kept"}


@pytest.mark.parametrize(
    "kind, values",
    [
        ("boolean", [b"\x01"]),
        ("float", [struct.pack("<f", 1.5)]),
        ("bytes", [2, b"\xff\xfe"]),
        ({"type": "fixed", "name": "Three", "size": 3}, [b"abc"]),
        ({"type": "enum", "name": "Side", "symbols": ["buy", "sell"]}, [1]),
        ({"type": "long", "logicalType": "timestamp-millis"}, [10**12]),
        ({"type": "array", "items": "int"}, [-2, 2, 5, 6, 1, 7, 0]),
        ({"type": "map", "values": "double"}, [1, "key", 2.5, 0]),
        (json.loads(record_schema("Link", onward=["null", "Link"])), [1, 1, 0]),
    ],
)
def test_new_fields_of_any_type_are_skipped(kind, values):
    assert decode_to_list(
        record_schema(new=kind, last="long"),
        {"last": "long"},
        make_frame(1, *values, 42),
    ) == [{"last": 42}]


def test_narrower_and_optional_types_are_promoted():
    schema = record_schema(price="float", volume=["null", "int"])
    frames = [
        make_frame(1, struct.pack("<f", 1.5), 1, 7),
        make_frame(1, struct.pack("<f", 1.5), 0),
    ]
    assert decode_to_list(schema, {"price": "double", "volume": "double"}, *frames) == [
        {"price": 1.5, "volume": 7.0},
        None,
    ]


@pytest.mark.parametrize(
    "reader, writer, resolves",
    [
        ("double", "int", True),
        ("int", "long", False),
        ("bytes", "string", True),
        (["null", "double"], "float", True),
        ("double", ["null", "double"], False),
        ({"type": "array", "items": "long"}, {"type": "array", "items": "int"}, True),
        ({"type": "array", "items": "long"}, {"type": "map", "values": "long"}, False),
        (
            {"type": "enum", "name": "E", "symbols": ["a"]},
            {"type": "enum", "name": "E", "symbols": ["a", "b"]},
            False,
        ),
        (
            {"type": "fixed", "name": "A", "size": 2, "aliases": ["B"]},
            {"type": "fixed", "name": "B", "size": 2},
            True,
        ),
        (*[json.loads(record_schema("Link", onward=["null", "Link"]))] * 2, True),
    ],
)
def test_field_is_incompatible_unless_all_writer_values_resolve(
    reader, writer, resolves
):
    schemas = (
        parse_schema(record_schema(value=avro_type)) for avro_type in (reader, writer)
    )
    assert find_incompatible_fields(*schemas) == ([] if resolves else ["value"])


def test_new_reader_field_requires_default_and_accepts_null_default():
    reader = parse_schema(
        record_schema(b="long", a="long", c=["null", "long"], defaults={"c": None})
    )
    assert find_incompatible_fields(
        reader, parse_schema(record_schema(other="long"))
    ) == ["b", "a"]
