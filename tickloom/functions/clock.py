"""Time arithmetic on Unix milliseconds.

Using only integer arithmetic makes results independent of the session time zone, floors pre-1970 times to the correct
bucket, and prevents out-of-range trade times from overflowing a timestamp.
"""

from datetime import date, datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_millis,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MIN_INT64 = -(2**63)


class TimeSemantics(Enum):
    """The time used to assign a trade to a window: event time at the venue or arrival time at the topic."""

    EVENT = "event"
    ARRIVAL = "arrival"

    @property
    def millis(self) -> Column:
        return (
            col("trade_ms")
            if self is TimeSemantics.EVENT
            else unix_millis("arrived_at")
        )


def floor_to_multiple(value: ColumnOrName, step: int | Column) -> Column:
    """Round down to a multiple of ``step``, clamping to the minimum int64 on underflow."""
    value, remainder = as_column(value), pmod(value, lit(step))
    return when(value < _MIN_INT64 + remainder, _MIN_INT64).otherwise(value - remainder)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide by ``divisor``, rounding toward negative infinity."""
    return call_function("div", as_column(value), lit(divisor)) - (
        as_column(value) % divisor < 0
    ).cast("int")


def millis_to_utc_date(millis: ColumnOrName) -> Column:
    """Convert Unix milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY).cast("int"))


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return millis_to_utc_date(unix_millis(timestamp))


def is_in_date_range(millis: ColumnOrName) -> Column:
    """Check whether the time falls in years 1 to 9999, the date range that any consumer can represent."""
    return as_column(millis).between(
        day_start_millis(date.min), day_start_millis(date.max) + DAY - 1
    )


def utc(*components: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*components, tzinfo=timezone.utc)


def day_start_millis(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in Unix milliseconds."""
    return (day - _EPOCH.date()).days * DAY


def date_literal(day: date) -> Column:
    """Build a date literal for any year; ``lit`` fails for years before 1000."""
    return millis_to_utc_date(lit(day_start_millis(day)))


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to Unix microseconds. Naive datetimes are treated as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal from Unix microseconds."""
    return timestamp_micros(lit(micros))
