"""Health metrics for feed connections and subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    stack,
    struct,
    unhex,
    unix_micros,
    when,
)

from tickloom.functions.clock import DAY, floor_div, timestamp_to_utc_date
from tickloom.operators.feed import checked_elements, select_trades
from tickloom.operators.messages import parse_messages
from tickloom.operators.reuse import materialize
from tickloom.operators.series import Series, previous, running_sum
from tickloom.sources.store import get_partition_values

_MESSAGE_TYPES = ("trade", "ping", "other", "malformed")
_DAY_US = 1000 * DAY


def compute_connection_health(messages: DataFrame) -> DataFrame:
    """Compute message counts by type, consecutive duplicate trade messages and the longest gap per connection.

    Payloads are parsed once and compared by SHA-256 digest, so the raw text is never shuffled.
    """
    message_type = col("message_type")
    category = when(~col("is_object"), "malformed").when(
        message_type.isin("trade", "ping"), message_type
    )
    digests = parse_messages(messages).select(
        "connection_id",
        "message_id",
        "received_at",
        category.otherwise("other").alias("kind"),
        when(message_type == "trade", unhex(sha2("raw_text", 256))).alias("digest"),
    )
    return (
        Series.of(
            materialize(digests), ["connection_id"], ["received_at", "message_id"]
        )
        .fold(before=previous(struct("received_at", "digest")))
        .rows.groupBy("connection_id")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            *(
                count_if(col("kind") == name).alias(f"{name}_messages")
                for name in _MESSAGE_TYPES
            ),
            count_if(col("digest") == col("before.digest")).alias("resent_messages"),
            F.max(unix_micros("received_at") - unix_micros("before.received_at")).alias(
                "longest_silence_us"
            ),
        )
    )


def compute_subscription_coverage(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Classify each connection and symbol pair as served, silent (no trades) or unsolicited (no subscription)."""
    join_keys = ["connection_id", "symbol"]
    requested = subscriptions.groupBy(join_keys).agg(
        count_distinct("sent_at").alias("request_count")
    )
    delivered = (
        select_trades(checked_elements(messages))
        .groupBy(join_keys)
        .agg(
            count("*").alias("trade_count"),
            F.min("received_at").alias("first_trade_at"),
        )
    )
    coverage = when(col("trade_count") == 0, "silent").when(
        col("request_count") == 0, "unsolicited"
    )
    return (
        requested.join(delivered, join_keys, "full")
        .fillna(0, ["request_count", "trade_count"])
        .withColumn("coverage", coverage.otherwise("served"))
    )


def compute_uptime(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute connection uptime, overlap and gaps for each subscribed symbol and UTC day with messages.

    A connection covers a symbol from its first subscription request for that symbol until its last message. A sweep
    line over each day's interval boundaries avoids a self-join of connections.
    """
    capture_day = timestamp_to_utc_date("received_at").alias("capture_day")
    last_seen = materialize(
        messages.groupBy("connection_id", capture_day).agg(
            F.max("received_at").alias("last_at")
        )
    )
    days = lit(get_partition_values(last_seen, "capture_day")).cast("array<date>")
    start = col("start_us")
    end = col("end_us")
    midnight = col("day_no") * _DAY_US
    boundaries = stack(
        lit(2),
        greatest(start, midnight),
        lit(1),
        least(end, midnight + _DAY_US),
        lit(-1),
    )
    coverage_events = (
        subscriptions.groupBy("connection_id", "symbol")
        .agg(unix_micros(F.min("sent_at")).alias("start_us"))
        .join(
            last_seen.groupBy("connection_id").agg(
                unix_micros(F.max("last_at")).alias("end_us")
            ),
            "connection_id",
        )
        .filter(start < end)
        .withColumn(
            "day_no",
            explode(sequence(floor_div(start, _DAY_US), floor_div(end - 1, _DAY_US))),
        )
        .withColumn("capture_day", date_from_unix_date(col("day_no").cast("int")))
        .filter(array_contains(days, col("capture_day")))
        .select("*", boundaries.alias("micros", "change"))
        .select(
            "symbol", "capture_day", (col("micros") - midnight).alias("at_us"), "change"
        )
    )
    symbol_days = (
        subscriptions.select("symbol")
        .distinct()
        .withColumn("capture_day", explode(days))
    )
    sweep_points = materialize(
        coverage_events.union(
            symbol_days.select("*", explode(lit([0, _DAY_US])), lit(0))
        )
        .groupBy("symbol", "capture_day", "at_us")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    # Each sweep point ends an interval with a constant number of active connections.
    active_connections = col("after") - col("change")
    duration_us = col("at_us") - col("since_us")
    gap_us = when(active_connections == 0, duration_us)
    return (
        Series.of(sweep_points, ["symbol", "capture_day"], ["at_us"])
        .fold(after=running_sum("change"), since_us=previous("at_us"))
        .rows.groupBy("symbol", "capture_day")
        .agg(
            F.sum("opened").alias("connection_count"),
            F.sum(when(active_connections >= 1, duration_us).otherwise(0)).alias(
                "covered_us"
            ),
            F.sum(when(active_connections >= 2, duration_us).otherwise(0)).alias(
                "overlap_us"
            ),
            count(gap_us).alias("gap_count"),
            coalesce(F.max(gap_us), lit(0)).alias("longest_gap_us"),
        )
    )
