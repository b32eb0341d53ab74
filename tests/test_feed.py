"""Tests for feed message parsing. All messages are synthetic, and many are deliberately malformed."""

import math
import random

import pytest

from tests.support import plain
from tests.support.comparing import assert_rows_equal, collect_sorted_rows
from tests.support.tables import create_df
from tickloom.operators import feed

VALID_TRADE_JSON = '{"s":"X:AB","p":50000.0,"v":0.1,"t":1000000}'
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "[]",
        "[1]",
        "{}",
        '{"p":1}',
        '""',
        '"1.5"',
        '"NaN"',
        '"-Infinity"',
        '"true"',
        '"[1]"',
        '"+INF"',
    ),
    *(
        "0",
        "-0.0",
        "5",
        "1.0",
        "1e3",
        "1E-400",
        "1e999",
        "0.1234567890123456789012345678901234567890123",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-INF",
        "nan",
        "01",
        "1.",
        ".5",
        "+1",
        "'a'",
        '"\\u00e9\\n"',
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" + "0" * 45,
    ),
]


def make_trade_message(*elements: str) -> str:
    return '{"type":"trade","data":[' + ",".join(elements) + "]}"


def is_valid_value(value: object) -> bool:
    return math.isfinite(value) if isinstance(value, float) else value is not None


def create_messages_df(spark, messages):
    return create_df(spark, "message_id bigint, raw_text string", enumerate(messages))


@pytest.fixture(scope="module")
def odd_texts():
    valid = make_trade_message(VALID_TRADE_JSON, VALID_TRADE_JSON)
    messages = [
        None,
        "",
        " ",
        f" \n{valid}\t",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]}}",
        f"{valid} x",
    ]
    messages += [
        f'{valid}],"other":[{valid}',
        valid.replace("trade", "Trade"),
        valid.upper(),
        valid.replace('"', "'"),
    ]
    messages += [
        '{"type":"trade"}',
        '{"data":[],"\\u0074ype":"tr\\u0061de"}',
        valid.replace('"s"', '"\\u0073"'),
    ]
    for value in EDGE_CASE_VALUES:
        messages += [
            value,
            make_trade_message(VALID_TRADE_JSON, value, VALID_TRADE_JSON),
        ]
        messages += [
            f'{valid[:-1]},"{key}":{value}}}'
            for key in ("type", "data", "seal", "failed")
        ]
        messages += [
            make_trade_message(
                f'{VALID_TRADE_JSON[:-1]},"{key}":{value}}}', VALID_TRADE_JSON
            )
            for key in "spvtx"
        ]
        messages += [
            make_trade_message(f'{{"{key}":{value},{VALID_TRADE_JSON[1:]}')
            for key in "spvt"
        ]
    messages += [valid[:end] for end in range(len(valid))]
    rng = random.Random(1)
    for _ in range(1500):
        pos = rng.randrange(len(valid))
        messages.append(
            valid[:pos]
            + rng.choice(["", *'{}[]",:\\ -.e07x\n'])
            + valid[pos + rng.randrange(2) :]
        )
    return messages


def test_each_element_is_parsed_into_a_trade(spark):
    message = make_trade_message(
        VALID_TRADE_JSON, '{"t":1000001,"v":0.5,"c":["1"],"p":3000,"s":"X:CD"}'
    )
    trades = feed.select_trades(
        feed.checked_elements(create_messages_df(spark, [message]))
    )
    assert trades.columns == [
        "message_id",
        "element_no",
        "symbol",
        "price",
        "volume",
        "trade_ms",
    ]
    assert_rows_equal(
        trades,
        [(0, 0, "X:AB", 50000.0, 0.1, 1000000), (0, 1, "X:CD", 3000.0, 0.5, 1000001)],
    )


@pytest.mark.parametrize("policy", [feed.checked_elements, feed.forwarded_elements])
def test_pings_and_empty_messages_produce_no_rows(spark, policy):
    assert_rows_equal(
        policy(
            create_messages_df(spark, ['{"type":"ping"}', "{}", make_trade_message()])
        ),
        [],
    )


def test_rejected_records_preserve_raw_text(spark):
    rejected = feed.select_rejects(
        feed.checked_elements(
            create_messages_df(
                spark, ["{bad", make_trade_message(VALID_TRADE_JSON, '{"s":1}', "null")]
            )
        )
    )
    expected = [
        (0, -1, "not_object", None, "{bad"),
        (1, 1, "bad_element", "s", '{"s":1}'),
    ]
    assert_rows_equal(rejected, [*expected, (1, 2, "bad_element", "s", "null")])


def test_negative_zero_is_preserved_in_valid_and_partially_invalid_messages(spark):
    negative_zero_trade = VALID_TRADE_JSON.replace("50000.0", "-0.0")
    messages = [
        make_trade_message(negative_zero_trade),
        make_trade_message(negative_zero_trade, "null"),
    ]
    trades = collect_sorted_rows(
        feed.select_trades(feed.forwarded_elements(create_messages_df(spark, messages)))
    )
    assert [math.copysign(1, row.price) for row in trades] == [-1, -1]


def test_ingestion_matches_strict_json_parser(spark, odd_texts):
    expected_trades, expected_rejects = [], []
    for message_id, message in enumerate(odd_texts):
        error, elements = plain.parse_message(message)
        if error:
            expected_rejects.append((message_id, -1, error, None))
        for element_no, fields in enumerate(elements):
            invalid_keys = [
                key for key, value in zip("spvt", fields) if not is_valid_value(value)
            ]
            if invalid_keys:
                expected_rejects.append(
                    (message_id, element_no, "bad_element", invalid_keys[0])
                )
            else:
                expected_trades.append((message_id, element_no, *fields))
    validated = feed.checked_elements(
        create_messages_df(spark, odd_texts).repartition(2)
    )
    assert_rows_equal(feed.select_trades(validated), expected_trades)
    assert_rows_equal(feed.select_rejects(validated).drop("raw_text"), expected_rejects)


def test_publishing_stops_at_the_first_incomplete_element(spark, odd_texts):
    expected_trades, expected_rejects = [], []
    for message_id, message in enumerate(odd_texts):
        error, elements = plain.parse_message(message)
        complete_prefix = plain.take_complete_prefix(elements)
        expected_trades += [
            (message_id, element_no, *fields)
            for element_no, fields in enumerate(complete_prefix)
        ]
        if error or len(complete_prefix) < len(elements):
            expected_rejects.append(
                (
                    message_id,
                    None if error else len(complete_prefix),
                    error or "bad_element",
                    message,
                )
            )
    forwarded = feed.forwarded_elements(
        create_messages_df(spark, odd_texts).repartition(2)
    )
    assert_rows_equal(feed.select_trades(forwarded), expected_trades)
    assert_rows_equal(feed.select_rejects(forwarded), expected_rejects)
