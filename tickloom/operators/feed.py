"""Parse feed messages into trades and rejected records.

There are two policies. Loading keeps every valid element of a message. Publishing stops at the first incomplete one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode_outer,
    transform,
    when,
)

from tickloom.functions.columns import is_finite
from tickloom.operators.messages import parse_messages

# Maps the keys of a data element to trade column names.
_TRADE_COLUMNS = {"s": "symbol", "p": "price", "v": "volume", "t": "trade_ms"}


def checked_elements(messages: DataFrame) -> DataFrame:
    """Validate messages, returning one row per trade element and one per invalid message (``element_no`` -1).

    ``reason`` is null for a valid trade. A rejected row has its own JSON in ``raw_text`` and, if it is an element,
    the first invalid field in ``bad_field``.
    """
    element = col("element")
    message_error = col("fault")
    bad_field = (
        when(message_error.isNotNull(), None)
        .when(element["s"].isNull(), "s")
        .when(~is_finite(element["p"]).eqNullSafe(True), "p")
        .when(~is_finite(element["v"]).eqNullSafe(True), "v")
        .when(element["t"].isNull(), "t")
    )
    element_text = when(
        bad_field.isNotNull(), _variant_to_text(get("originals", "position"))
    )
    return (
        parse_messages(messages)
        .withColumn("fault", _message_reject_reason())
        .select("*", posexplode_outer("elements").alias("position", "element"))
        .filter(col("position").isNotNull() | message_error.isNotNull())
        .select(
            *_envelope_columns(messages),
            coalesce("position", lit(-1)).alias("element_no"),
            *_extract_trade_columns(element),
            when(bad_field.isNotNull(), "bad_element")
            .otherwise(message_error)
            .alias("reason"),
            bad_field.alias("bad_field"),
            when(message_error.isNotNull(), col("raw_text"))
            .otherwise(element_text)
            .alias("raw_text"),
        )
    )


def forwarded_elements(messages: DataFrame) -> DataFrame:
    """Return the elements to publish: those before each message's first incomplete element, regardless of values.

    Topic consumers receive a contiguous prefix of every message and are responsible for validating the values.
    An invalid or truncated message also produces one row with its ``raw_text``, the ``reason`` and the
    ``element_no`` at which it was truncated, if any.
    """

    def is_incomplete(element: Column) -> Column:
        return greatest(*(element[key].isNull() for key in _TRADE_COLUMNS))

    stop_index = (
        array_position(array_append(transform("elements", is_incomplete), True), True)
        - 1
    )
    reason = coalesce(
        _message_reject_reason(),
        when(col("element_no") == col("stops_at"), "bad_element"),
    )
    return (
        parse_messages(messages)
        .withColumn("stops_at", stop_index)
        .select("*", posexplode_outer("elements").alias("element_no", "element"))
        .filter((col("element_no") < col("stops_at")) | reason.isNotNull())
        .select(
            *_envelope_columns(messages),
            "element_no",
            *_extract_trade_columns(col("element")),
            reason.alias("reason"),
            when(reason.isNotNull(), col("raw_text")).alias("raw_text"),
        )
    )


def is_trade() -> Column:
    """Check whether a row from :func:`checked_elements` or :func:`forwarded_elements` is an accepted trade."""
    return col("reason").isNull()


def select_trades(elements: DataFrame) -> DataFrame:
    """Return the accepted trades from checked or forwarded elements."""
    return elements.filter(is_trade()).drop("reason", "bad_field", "raw_text")


def select_rejects(elements: DataFrame) -> DataFrame:
    """Return the rejected messages and elements from checked or forwarded elements."""
    return elements.filter(~is_trade()).drop(*_TRADE_COLUMNS.values())


def _envelope_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "raw_text"]


def _extract_trade_columns(element: Column) -> list[Column]:
    return [element[key].alias(column) for key, column in _TRADE_COLUMNS.items()]


def _variant_to_text(variant: Column) -> Column:
    """Render objects, arrays and null as JSON, and other values as plain text. Unlike ``to_json``, supports codegen."""
    return coalesce(variant.try_cast("string"), lit("null"))


def _message_reject_reason() -> Column:
    """Return the reason for rejecting an entire parsed message, or null. Pings and other types are not errors."""
    is_missing_data = (col("message_type") == "trade") & col("elements").isNull()
    return when(~col("is_object"), "not_object").when(is_missing_data, "no_data")
