"""Schemas for the input tables and the records that the jobs publish.

Columns ending in ``_ms``, ``window_start`` and ``window_end`` hold Unix epoch milliseconds.
"""

FEED_MESSAGES = (
    "message_id bigint, connection_id bigint, received_at timestamp, raw_text string"
)
SUBSCRIPTIONS = "connection_id bigint, symbol string, sent_at timestamp"
TRADES = "record_id bigint, symbol string, price double, volume double, trade_ms bigint, arrived_at timestamp"
TRADE_LOG = "partition_id bigint, log_offset bigint, record_key binary, record_value binary, arrived_at timestamp"
OUTPUT_LOG = "topic string, partition_id bigint, log_offset bigint, record_value binary, emitted_at timestamp"
WIRE_SCHEMAS = "schema_id bigint, subject string, version_no int, schema_text string"
INSTRUMENTS = "symbol string, venue string, base_asset string, quote_asset string, in_basket boolean, threshold_pct double"
PRICE_AGGREGATES = (
    "symbol string, bucket_ms bigint, window_start bigint, window_end bigint, "
    "avg_price double, min_price double, max_price double, total_volume double, trade_count bigint"
)
WINDOW_ARCHIVE = f"record_id bigint, {PRICE_AGGREGATES}, stored_at timestamp"

INPUT_TABLES = {
    "feed_messages": FEED_MESSAGES,
    "subscriptions": SUBSCRIPTIONS,
    "trades": TRADES,
    "trade_log": TRADE_LOG,
    "output_log": OUTPUT_LOG,
    "window_archive": WINDOW_ARCHIVE,
    "instruments": INSTRUMENTS,
    "wire_schemas": WIRE_SCHEMAS,
}

TRADES_TOPIC = "trades"
AGGREGATES_TOPIC = "price_aggregates"
ALERTS_TOPIC = "alerts"

# Record fields for each topic, in serialization order: (Avro field, Avro type, column).
TOPIC_FIELDS = {
    TRADES_TOPIC: (
        ("symbol", "string", "symbol"),
        ("price", "double", "price"),
        ("volume", "double", "volume"),
        ("timestamp", "long", "trade_ms"),
    ),
    AGGREGATES_TOPIC: (
        ("symbol", "string", "symbol"),
        ("windowStart", "long", "window_start"),
        ("windowEnd", "long", "window_end"),
        ("avgPrice", "double", "avg_price"),
        ("minPrice", "double", "min_price"),
        ("maxPrice", "double", "max_price"),
        ("totalVolume", "double", "total_volume"),
        ("tradeCount", "long", "trade_count"),
    ),
    ALERTS_TOPIC: (
        ("symbol", "string", "symbol"),
        ("windowStart", "long", "window_start"),
        ("prevAvgPrice", "double", "prev_avg_price"),
        ("currAvgPrice", "double", "curr_avg_price"),
        ("changePercent", "double", "change_percent"),
    ),
}
