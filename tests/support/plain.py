"""Pure Python reference implementations of the library's core transformations."""

import json
import math
from collections import namedtuple
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import takewhile
from statistics import fmean

from tests.support.tables import WINDOW_MS, Trade, group_rows, read_table_rows
from tests.support.wire import FrameReader
from tickloom.functions.clock import DAY, HOUR

Window = namedtuple(
    "Window",
    "symbol bucket_ms window_start window_end avg_price min_price max_price total_volume trade_count",
)
Alert = namedtuple(
    "Alert",
    "symbol bucket_ms window_start prev_avg_price curr_avg_price change_percent",
)


def millis_to_date(millis: int) -> date:
    return date(1970, 1, 1) + timedelta(days=millis // DAY)


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_typed_fields(element: object) -> tuple:
    """Return a data element's symbol, price, volume and timestamp, each None if missing or of the wrong JSON type."""
    symbol, price, volume, trade_ms = map(
        (element if isinstance(element, dict) else {}).get, "spvt"
    )
    return (
        symbol if type(symbol) is str else None,
        *(
            float(value) if type(value) in (int, float) else None
            for value in (price, volume)
        ),
        trade_ms if type(trade_ms) is int and -(2**63) <= trade_ms < 2**63 else None,
    )


def parse_message(text: str | None) -> tuple[str | None, list[tuple]]:
    """Return the message-level rejection reason, if any, and the typed fields of each data element."""
    message = parse_json_object(text)
    if message is None:
        return "not_object", []
    if message.get("type") != "trade":
        return None, []
    if not isinstance(message.get("data"), list):
        return "no_data", []
    return None, [extract_typed_fields(element) for element in message["data"]]


def take_complete_prefix(elements: list[tuple]) -> list[tuple]:
    return list(takewhile(lambda fields: None not in fields, elements))


def filter_valid_trades(trades: Iterable[Trade]) -> list[Trade]:
    return [
        row
        for row in trades
        if None not in row and math.isfinite(row.price) and math.isfinite(row.volume)
    ]


def filter_positive_trades(trades: Iterable[Trade]) -> list[Trade]:
    return [
        row for row in filter_valid_trades(trades) if row.price > 0 and row.volume > 0
    ]


def filter_valid_dates(trades: Iterable[Trade]) -> list[Trade]:
    return [
        row
        for row in trades
        if -62_135_596_800_000 <= row.trade_ms < 253_402_300_800_000
    ]


def read_logged_trades(data_dir: str) -> list[Trade]:
    """Return a trade for every decodable record in the trades topic, including duplicates."""
    reader = FrameReader(data_dir)
    decoded = (
        (reader.read(row.record_value)[2], row)
        for row in read_table_rows(data_dir, "trade_log")
    )
    return [Trade(0, *fields, row.arrived_at) for fields, row in decoded if fields]


def arrival_windows(
    trades: Iterable[Trade], window_ms: int = WINDOW_MS
) -> list[Window]:
    groups = group_rows(
        filter_valid_trades(trades),
        lambda row: (row.symbol, row.arrived_at // 1000 // window_ms * window_ms),
    )
    windows = []
    for key, rows in groups.items():
        _, _, prices, volumes, times, _ = zip(*rows)
        price_range = min(prices), max(prices)
        windows.append(
            Window(
                *key,
                min(times),
                max(times),
                fmean(prices),
                *price_range,
                math.fsum(volumes),
                len(rows),
            )
        )
    return sorted(windows)


def alerts(windows: Iterable[Window], threshold_pct: float = 2.0) -> list[Alert]:
    """Compute price change alerts. Windows must be in time order within each symbol."""
    last_avg_by_symbol, triggered = {}, []
    for window in windows:
        prev_avg = last_avg_by_symbol.get(window.symbol)
        curr_avg = window.avg_price
        last_avg_by_symbol[window.symbol] = curr_avg
        if (
            prev_avg
            and (change_pct := abs((curr_avg - prev_avg) / prev_avg * 100))
            >= threshold_pct
        ):
            triggered.append(
                Alert(
                    window.symbol,
                    window.bucket_ms,
                    window.window_start,
                    prev_avg,
                    curr_avg,
                    change_pct,
                )
            )
    return triggered


def read_archive_records(data_dir: str) -> list[tuple]:
    """Return valid archive records, deduplicated by `record_id` and sorted by time."""
    deduplicated = {
        row.record_id: row for row in read_table_rows(data_dir, "window_archive")
    }.values()
    valid_rows = (
        row
        for row in deduplicated
        if all(math.isfinite(value) for value in row if isinstance(value, float))
    )
    return sorted(
        (row for row in valid_rows if row.trade_count > 0),
        key=lambda row: (row.bucket_ms, row.record_id),
    )


def read_price_histories(data_dir: str) -> dict[str, list[tuple]]:
    """Return archive records with a positive average price, grouped by symbol and sorted by time."""
    return group_rows(
        (row for row in read_archive_records(data_dir) if row.avg_price > 0),
        lambda row: row.symbol,
    )


def hourly_returns(data_dir: str) -> dict[str, dict[int, float]]:
    """Compute hourly log returns per symbol in time order, skipping hours with no close in the preceding hour."""
    returns = {}
    for symbol, records in read_price_histories(data_dir).items():
        close = {row.bucket_ms // HOUR * HOUR: row.avg_price for row in records}
        returns[symbol] = {
            hour: math.log(close[hour] / close[hour - HOUR])
            for hour in close
            if hour - HOUR in close
        }
    return returns
