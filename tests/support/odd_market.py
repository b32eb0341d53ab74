"""Generate a small synthetic market dataset with frequent edge cases.

The data is skewed: one symbol accounts for over a third of the rows, many of them in a single millisecond or archived
window. It also includes nulls, non-finite and negative numbers, timestamps before 1970 and after 9999, duplicates, and
deliberately corrupted messages and frames.
"""

import json
import math
import random

import pyarrow.parquet as pq

from tests.support import plain
from tests.support.tables import MIDNIGHT_MS, WINDOW_MS, Record, Trade, to_arrow_table
from tests.support.wire import make_frame, record_schema, topic_schema
from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.sources.tables import table_path

HOT, PEGGED = "X:AAZUDOL", "X:PEGZUDOL"
INSTRUMENTS = [
    (HOT, "X", "AA", "ZUDOL", True, None),
    ("Y:AAZUDOL", "Y", "AA", "ZUDOL", False, 0.5),
    ("X:BBAA", "X", "BB", "AA", True, math.nan),
    ("Y:BBAA", "Y", "BB", "AA", None, 4.0),
    ("X:BBCC", "X", "BB", "CC", False, None),
    ("X:DDEE", "X", "DD", "EE", False, None),
    (PEGGED, "X", "PEG", "ZUDOL", True, None),
    ("X:BLANK", None, None, None, False, None),
    ("X:NEVER", "X", "NEVER", "ZUDOL", True, None),
]
UNLISTED = [
    "",
    " x:aazudol ",
    'say "a,b"\\',
    "line\nbreak",
    "\uff3a:\u00d6",
    "\U0001d54f:O\u0308",
    "L" * 300,
]
SYMBOLS = [row[0] for row in INSTRUMENTS[:-1]] + UNLISTED

_FLAGS_TYPE = ["null", {"type": "array", "items": "string"}]
_REORDERED_SCHEMA = record_schema(
    timestamp="long",
    flags=_FLAGS_TYPE,
    volume="double",
    symbol="string",
    price="double",
    defaults={"flags": None},
)
WIRE_SCHEMAS = [
    (1, "trades-value", 1, topic_schema("trades")),
    (2, "trades-key", 1, '{"type": "string"}'),
    (3, "price_aggregates-value", 1, topic_schema("price_aggregates")),
    (4, "alerts-value", 1, topic_schema("alerts")),
    (3_000_000_000, "trades-value", 2, _REORDERED_SCHEMA),
    (
        260,
        "trades-value",
        3,
        record_schema(symbol="string", price="double", timestamp="long"),
    ),
]


def write_edge_case_market_data(data_dir: str) -> str:
    rng = random.Random(7)
    trades = _generate_trades(rng)
    tables = {
        "trades": trades,
        "feed_messages": _messages(rng, trades),
        "subscriptions": [
            (conn_id, symbol, rng.randrange(2))
            for conn_id in (0, 1, 9)
            for symbol in SYMBOLS[:9] * 2
        ],
        "trade_log": _generate_trade_log(rng, trades),
        "output_log": _generate_output_log(rng, trades),
        "window_archive": _generate_archive(rng),
        "instruments": INSTRUMENTS,
        "wire_schemas": WIRE_SCHEMAS,
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(name, rng.sample(rows, len(rows))),
            table_path(data_dir, name),
        )
    return data_dir


def _generate_trades(rng: random.Random) -> list[Trade]:
    rows = []
    for burst_start in (
        MIDNIGHT_MS - 5 * HOUR,
        MIDNIGHT_MS - 4 * MINUTE,
        MIDNIGHT_MS + HOUR,
        MIDNIGHT_MS + DAY - 4 * MINUTE,
    ):
        for _ in range(450):
            symbol = rng.choice([HOT] * 5 + SYMBOLS)
            trade_ms = burst_start + rng.randrange(0, 8 * MINUTE, 250)
            price = 1.1 if symbol == PEGGED else 100 * rng.lognormvariate(0, 0.02)
            delay_us = rng.choice(
                [0, 40_001, 900_500] * 8 + [-30e6, -90e6, 300e6, 2000e6, DAY * 1500]
            )
            volume = rng.choice([0.5, round(rng.expovariate(1), 6)])
            rows.append(
                Trade(
                    0, symbol, price, volume, trade_ms, trade_ms * 1000 + int(delay_us)
                )
            )
    rows += [
        Trade(
            0,
            HOT,
            99 + rng.paretovariate(3),
            0.25,
            MIDNIGHT_MS + 5,
            MIDNIGHT_MS * 1000 + 7000,
        )
        for _ in range(350)
    ]
    edge_case_values = {
        "symbol": [None],
        "price": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0, 1e4],
        "volume": [None, math.nan, math.inf, 0.0, -0.0, -1.0, 1e-9, 2e15],
        "trade_ms": [
            None,
            0,
            -1,
            -DAY - 1,
            MIDNIGHT_MS // 1000,
            MIDNIGHT_MS + 365 * DAY,
            10**15,
        ],
    }
    for column, values in edge_case_values.items():
        rows += [
            rng.choice(rows[:1800])._replace(**{column: value}) for value in values * 3
        ]
    rows += [
        row._replace(arrived_at=row.arrived_at + rng.randrange(10**9))
        for row in rng.sample(rows, 60)
    ]
    ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return sorted(
        (row._replace(record_id=record_id) for row, record_id in zip(rows, ids)),
        key=lambda row: row.arrived_at,
    )


def _messages(rng: random.Random, trades: list[Trade]) -> list[tuple]:
    messages = []
    for start in range(0, len(trades), 4):
        batch = trades[start : start + 4]
        data = [dict(zip("spvt", row[1:5])) for row in batch]
        if rng.random() < 0.1:
            data.insert(
                1,
                rng.choice(
                    [
                        None,
                        7,
                        {},
                        data[0] | {"p": "1.5"},
                        data[0] | {"t": 1.0},
                        data[0] | {"s": 5},
                    ]
                ),
            )
        text = json.dumps(
            {"type": "trade", "data": data}, ensure_ascii=rng.random() < 0.5
        )
        noise = [
            text,
            text[:-3],
            f"{text}]}}",
            None,
            " ",
            "[]",
            "{}",
            '{"type":"ping"}',
            '{"type":"trade","data":"x"}',
        ]
        conn_id = rng.choice([0, 0, 1, 2])
        messages += [
            (conn_id, batch[-1].arrived_at, payload)
            for payload in [text, *rng.sample(noise, rng.random() < 0.3)]
        ]
    return [(message_id, *row) for message_id, row in enumerate(messages)]


def _maybe_corrupt_frame(rng: random.Random, frame: bytes) -> bytes | None:
    """Return the frame unchanged 90% of the time, otherwise a null, corrupted or wrong-schema frame."""
    corrupted = [
        None,
        b"",
        frame[:-1],
        frame[5:],
        b"\x01" + frame[1:],
        frame + b"tail",
        frame.replace(b":", b"\xff", 1),
    ]
    wrong_schema = [
        make_frame(99, frame[5:]),
        make_frame(2, "key"),
        make_frame(260, HOT, 1.0, 1),
        frame[:5] + make_frame(0, 2**40)[5:],
    ]
    return frame if rng.random() < 0.9 else rng.choice(corrupted + wrong_schema)


def _assign_offsets(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Assign each record a partition and offset, with offset gaps and duplicate deliveries."""
    offsets, log = [2**32 - 200, 65_400, 0], []
    for fields in records:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 8 + [2, 5])
        log.append((partition, offsets[partition], *fields))
    return log + rng.choices(log, k=40)


def _generate_trade_log(rng: random.Random, trades: list[Trade]) -> list[tuple]:
    records = []
    for _, symbol, price, volume, trade_ms, arrived_at in (
        row for row in trades if None not in row
    ):
        flags = rng.choice([[0], [1, 0], [1, 2, "a", "\u00e9", 1, "b", 0]])
        frames = [
            make_frame(1, symbol, price, volume, trade_ms),
            make_frame(3_000_000_000, trade_ms, *flags, volume, symbol, price),
        ]
        key = rng.choice(
            [make_frame(2, symbol)] * 20
            + [None, symbol.encode(), make_frame(2, "other")]
        )
        records.append((key, _maybe_corrupt_frame(rng, rng.choice(frames)), arrived_at))
    return _assign_offsets(rng, records)


def _generate_output_log(rng: random.Random, trades: list[Trade]) -> list[tuple]:
    windows = plain.arrival_windows(trades)
    alerts = plain.alerts(windows)
    windows += [
        row._replace(avg_price=rng.choice([math.nan, 0.0, 90.0]))
        for row in rng.sample(windows, 30)
    ]
    alerts += [
        row._replace(change_percent=rng.choice([math.nan, 50.0]))
        for row in rng.sample(alerts, 30)
    ]
    log = [("Alerts", 0, 0, make_frame(4, HOT, 0, 1.0, 2.0, 100.0), 0)]
    for topic, schema_id, rows in (
        ("price_aggregates", 3, windows),
        ("alerts", 4, alerts),
    ):
        frames = (
            _maybe_corrupt_frame(rng, make_frame(schema_id, row.symbol, *row[2:]))
            for row in rows
        )
        records = [
            (frame, (row.bucket_ms + WINDOW_MS - 1) * 1000)
            for frame, row in zip(frames, rows)
        ]
        log += [(topic, *row) for row in _assign_offsets(rng, records)]
    return log


def _generate_archive(rng: random.Random) -> list[Record]:
    """Generate six days of records around March 1, with two groups of symbols each driven by its own return factor."""
    price_levels, rows = dict.fromkeys(SYMBOLS, 100.0), []

    def add_record(symbol: str, bucket_ms: int, price: float) -> None:
        prices = price, price * rng.uniform(0.99, 1), price * rng.uniform(1, 1.01)
        volume_and_count = rng.lognormvariate(0, 1.2), rng.randint(1, 3 + len(symbol))
        stored_at = (bucket_ms + rng.choice([WINDOW_MS] * 20 + [2 * DAY])) * 1000
        record_id = rng.getrandbits(62) - 2**61
        rows.append(
            Record(
                record_id,
                symbol,
                bucket_ms,
                bucket_ms - 9,
                bucket_ms,
                *prices,
                *volume_and_count,
                stored_at,
            )
        )

    for hour in range(MIDNIGHT_MS - 12 * DAY, MIDNIGHT_MS - 6 * DAY, HOUR):
        factors = [rng.gauss(0, 0.02), rng.gauss(0, 0.03), 0]
        for i, symbol in enumerate(SYMBOLS):
            price_levels[symbol] *= rng.lognormvariate(factors[i % 3], 0.01)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]) + 3 * (symbol == HOT)):
                price = (
                    1.1
                    if symbol == PEGGED
                    else price_levels[symbol] * rng.lognormvariate(0, 0.003)
                )
                add_record(symbol, hour + rng.randrange(0, HOUR, WINDOW_MS), price)
    for _ in range(600):
        add_record(
            HOT, MIDNIGHT_MS - 8 * DAY, price_levels[HOT] * rng.lognormvariate(0, 0.01)
        )
    for price in (math.nan, math.inf, 0.0, -5.0):
        add_record(rng.choice(SYMBOLS), MIDNIGHT_MS - rng.randint(7, 12) * DAY, price)
    add_record("X:ONCE", -WINDOW_MS, 3.0)
    rows += [
        rows[0]._replace(record_id=1, trade_count=0),
        rows[1]._replace(record_id=2, total_volume=math.nan),
    ]
    return rows + rng.choices(rows, k=100) + [rows[5]] * 100
