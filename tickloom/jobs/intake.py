"""Ingest captures idempotently: each input row is stored once, even if loads overlap or are rerun.

Accepted and quarantined rows are two partitions of the same table, so the input is parsed once and both are written
in a single commit. An interrupted job can never leave them out of sync.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tickloom.functions.clock import timestamp_to_utc_date
from tickloom.operators import feed
from tickloom.operators.quality import flag_bad_ticks
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    decode_trades,
    is_readable,
    require_positions,
)
from tickloom.sources.registry import Registry
from tickloom.sources.store import Table, get_partition_values

_SECTION_COLUMN = "section"


def section_column(is_accepted: Column) -> Column:
    """Build the partition column that separates accepted rows from quarantined rows."""
    return when(is_accepted, "accepted").otherwise("quarantine").alias(_SECTION_COLUMN)


def read_accepted(table: Table) -> DataFrame:
    """Read the accepted rows of a table written by one of these jobs."""
    return table.read().filter(col(_SECTION_COLUMN) == "accepted").drop(_SECTION_COLUMN)


def read_quarantined(table: Table) -> DataFrame:
    """Read the quarantined rows of a table written by one of these jobs."""
    return (
        table.read().filter(col(_SECTION_COLUMN) == "quarantine").drop(_SECTION_COLUMN)
    )


def ingest_feed(messages: DataFrame, location: str) -> Table:
    """Append trades from new messages by UTC arrival day; quarantine invalid messages and elements with their text."""
    table = Table(messages.sparkSession, location, [_SECTION_COLUMN, "day"])
    new_messages = _filter_new_rows(
        messages.withColumn("day", timestamp_to_utc_date("received_at")),
        table,
        ["message_id"],
    )
    return table.append(
        feed.checked_elements(new_messages).select("*", section_column(feed.is_trade()))
    )


def quarantine_feed(messages: DataFrame, location: str) -> Table:
    """Write only the rows :func:`ingest_feed` would reject, so a capture can be inspected before it is loaded."""
    rejected = feed.select_rejects(feed.checked_elements(messages))
    return Table(messages.sparkSession, location).replace(rejected.hint("rebalance"))


def land_trades(trade_log: DataFrame, registry: Registry, location: str) -> Table:
    """Append trade records whose topic positions are not yet stored; quarantine unreadable ones with their raw bytes."""
    table = Table(trade_log.sparkSession, location, [_SECTION_COLUMN, "day"])
    day = timestamp_to_utc_date("arrived_at").alias("day")
    records = require_positions(trade_log).select(
        *POSITION_COLUMNS, "record_value", "arrived_at", day
    )
    decoded = decode_trades(
        _filter_new_rows(
            records.dropDuplicates(POSITION_COLUMNS), table, POSITION_COLUMNS
        ),
        registry,
    )
    unreadable_bytes = when(~is_readable(), col("record_value"))
    return table.append(
        decoded.withColumn("record_value", unreadable_bytes).select(
            "*", section_column(is_readable())
        )
    )


def filter_bad_ticks(
    trades: DataFrame, location: str, max_deviation_pct: float = 5.0
) -> Table:
    """Write the valid trades, quarantining those that deviate too far from the per-minute median price."""
    flagged = (
        flag_bad_ticks(trades, max_deviation_pct)
        .select("*", section_column(~col("is_bad_tick")))
        .drop("is_bad_tick")
    )
    return Table(trades.sparkSession, location, [_SECTION_COLUMN]).replace(flagged)


def _filter_new_rows(
    incoming: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is already stored. Duplicates share a day, so only the incoming days are scanned."""
    if not table.version:
        return incoming
    existing = table.read().filter(
        col("day").isin(get_partition_values(incoming, "day"))
    )
    return incoming.join(existing.select(*key_columns), list(key_columns), "left_anti")
