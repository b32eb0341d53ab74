"""Encode and decode between typed rows and the framed records of the three topics. Neither requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from tickloom.functions.clock import floor_to_multiple
from tickloom.functions.columns import first_by
from tickloom.functions.frames import (
    decode_frame,
    encode_frame,
    frame_schema_id,
    header_error,
)
from tickloom.functions.resolution import encode_default, encode_varint
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.operators.series import Series
from tickloom.schemas import TOPIC_FIELDS, TRADES_TOPIC
from tickloom.settings import (
    DEFAULT_SCHEMA_IDS,
    WINDOW_SECONDS,
    SchemaIds,
    window_millis,
)
from tickloom.sources.registry import Registry

STATUS_OK = "ok"
POSITION_COLUMNS = ("partition_id", "log_offset")

# Source of writer schemas: a registry with its own field layouts, or plain schema ids for the standard layouts.
Framing = Registry | SchemaIds


def require_positions(log: DataFrame) -> DataFrame:
    """Add a check that fails on a null partition or offset, since such records would be treated as duplicates."""
    missing_position_error = raise_error(
        "every record of a topic needs a partition_id and a log_offset"
    )
    return log.withColumns(
        {name: coalesce(name, missing_position_error) for name in POSITION_COLUMNS}
    )


def partition_for_key(key_column: str, num_partitions: int) -> Column:
    """Return the topic partition for a key, using hash partitioning."""
    if num_partitions < 1:
        raise ValueError(f"a topic needs at least one partition, got {num_partitions}")
    return pmod(xxhash64(key_column), lit(num_partitions)).alias("partition_id")


def record_columns(topic: str) -> list[str]:
    """Return the column names of a topic's records."""
    return [column for _, _, column in TOPIC_FIELDS[topic]]


def is_readable() -> Column:
    """Return a predicate that matches successfully decoded records."""
    return col("frame_status") == STATUS_OK


def decode_trades(trade_log: DataFrame, registry: Registry) -> DataFrame:
    """Decode records of the trades topic, adding ``schema_id``, ``frame_status`` and the trade columns.

    Fields are resolved by name against each record's writer schema, so a newly registered version needs no code
    change. The status is the first of ``missing``, ``short``, ``bad_magic``, ``unknown_schema``, ``incompatible``,
    ``too_deep`` and ``bad_body`` that applies, or else ``ok``. Trade columns are populated only for ``ok`` records.
    """
    return _decode(trade_log, registry, TRADES_TOPIC, subject=None)


def decode_outputs(
    output_log: DataFrame,
    registry: Registry,
    topic: str,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Decode the records of one output topic using that topic's schemas.

    The records do not identify their window, so ``bucket_ms`` is derived from the emission time.
    """
    records = _decode(
        output_log.filter(col("topic") == topic),
        registry,
        topic,
        subject=f"{topic}-value",
    )
    return records.withColumn("bucket_ms", emission_bucket(window_seconds))


def decode_by_topic(
    output_log: DataFrame, registry: Registry, topics: Sequence[str]
) -> DataFrame:
    """Decode a multi-topic log in one pass, adding ``frame_status`` and a struct column named after each topic.

    Only the struct for a record's own topic is populated. Records from unlisted topics get status ``unknown_topic``.
    """
    records = output_log.withColumn("frame_status", lit("unknown_topic"))
    for topic in topics:
        topic_value = when(col("topic") == topic, col("record_value")).alias(
            "record_value"
        )
        decoded = _decode(
            records.select(struct("*").alias("row"), topic_value),
            registry,
            topic,
            f"{topic}-value",
        )
        status = when(col("row.topic") == topic, col("frame_status")).otherwise(
            col("row.frame_status")
        )
        passthrough_columns = (
            col("row")[name].alias(name)
            for name in records.columns
            if name != "frame_status"
        )
        records = decoded.select(
            *passthrough_columns,
            struct(*record_columns(topic)).alias(topic),
            status.alias("frame_status"),
        )
    return records


def emission_bucket(window_seconds: int) -> Column:
    """Derive a record's window start from ``emitted_at``, which falls at the end of that window."""
    return floor_to_multiple(unix_millis("emitted_at"), window_millis(window_seconds))


def decode_published_windows(
    output_log: DataFrame,
    registry: Registry,
    topic: str,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Decode an output topic and deduplicate by symbol and window, keeping the lowest (partition, offset)."""
    records = decode_outputs(output_log, registry, topic, window_seconds).filter(
        is_readable()
    )
    first_values = (
        first_by(name, POSITION_COLUMNS).alias(name)
        for name in record_columns(topic)
        if name != "symbol"
    )
    return records.groupBy("bucket_ms", "symbol").agg(*first_values)


def _decode(
    log: DataFrame, registry: Registry, topic: str, subject: str | None
) -> DataFrame:
    reader_fields = {field: field_type for field, field_type, _ in TOPIC_FIELDS[topic]}
    writer_schemas = registry.writers_of(reader_fields, subject)
    schema_id = col("schema_id")
    record = col("_record")
    status = (
        when(record["symbol"].isNotNull(), STATUS_OK)
        .when(record.isNotNull(), "too_deep")
        .when(schema_id.isNull(), header_error("record_value"))
        .when(schema_id.isin(list(writer_schemas)), "bad_body")
        .when(schema_id.isin(list(registry.schemas)), "incompatible")
        .otherwise("unknown_schema")
    )
    decoded_columns = {
        "schema_id": frame_schema_id("record_value"),
        "_record": decode_frame("record_value", writer_schemas, reader_fields),
    }
    fields = (record[field].alias(column) for field, _, column in TOPIC_FIELDS[topic])
    return log.withColumns(decoded_columns).select(
        *log.columns, schema_id, status.alias("frame_status"), *fields
    )


def record_value(topic: str, framing: Framing = DEFAULT_SCHEMA_IDS) -> Column:
    """Encode a topic's framed record value from the columns mapped to its fields.

    A registered schema may reorder fields, make them optional and add fields with defaults. A schema that omits a
    record field or changes its type raises ``ValueError``.
    """
    pending_fields = {
        field: (column, field_type) for field, field_type, column in TOPIC_FIELDS[topic]
    }
    if isinstance(framing, SchemaIds):
        return encode_frame(framing.of_topic(topic), pending_fields.values()).alias(
            "record_value"
        )
    schema_id = framing.first_version(f"{topic}-value")
    body_parts = []
    for field in framing.schemas[schema_id].get("fields", ()):
        allowed_types = [
            branch["type"] for branch in field["type"].get("branches", [field["type"]])
        ]
        column, field_type = pending_fields.pop(field["name"], (None, None))
        if field_type in allowed_types:
            body_parts += [encode_varint(allowed_types.index(field_type))] * (
                "branches" in field["type"]
            ) + [(column, field_type)]
        elif column is None and "default" in field:
            body_parts.append(encode_default(field["type"], field["default"]))
        else:
            raise ValueError(
                f"a record of {topic} cannot fill the field {field['name']} of schema {schema_id}"
            )
    if pending_fields:
        raise ValueError(
            f"schema {schema_id} has no field for {', '.join(pending_fields)}"
        )
    return encode_frame(schema_id, body_parts).alias("record_value")


def trade_key(framing: Framing = DEFAULT_SCHEMA_IDS) -> Column:
    """Encode the symbol as a trade's framed record key, which keeps each symbol's trades in one partition."""
    schema_id = (
        framing.trade_key
        if isinstance(framing, SchemaIds)
        else framing.first_version(f"{TRADES_TOPIC}-key")
    )
    if isinstance(framing, Registry) and framing.schemas[schema_id]["type"] != "string":
        raise ValueError(
            f"the key of a trade is a string, but schema {schema_id} is none"
        )
    return encode_frame(schema_id, [("symbol", "string")]).alias("record_key")


def encode_trades_as_topic(
    trades: DataFrame, num_partitions: int = 8, framing: Framing = DEFAULT_SCHEMA_IDS
) -> DataFrame:
    """Encode stored trades as topic records, partitioned by symbol with contiguous offsets in arrival order.

    A topic has few partitions, so each one's offsets are assigned by many parallel tasks. Output is in offset order.
    """
    partitioned_trades = filter_valid_trades(trades).withColumn(
        "partition_id", partition_for_key("symbol", num_partitions)
    )
    return (
        Series.of(partitioned_trades, ["partition_id"], ["arrived_at", "record_id"])
        .numbered("log_offset")
        .select(
            "record_id",
            *POSITION_COLUMNS,
            trade_key(framing),
            record_value(TRADES_TOPIC, framing),
            "arrived_at",
        )
    )
