"""Data quality audits for Kafka topics. Duplicate deliveries of the same partition and offset are counted once."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.clock import HOUR, floor_to_multiple, timestamp_to_utc_date
from tickloom.functions.frames import frame_schema_id
from tickloom.operators.reuse import materialize
from tickloom.operators.series import Series, previous, running_max, running_sum
from tickloom.operators.spikes import with_previous_window, filter_spikes
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    decode_trades,
    is_readable,
    require_positions,
    decode_published_windows,
    trade_key,
)
from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC, TRADES_TOPIC
from tickloom.settings import (
    DEFAULT_SCHEMA_IDS,
    DEFAULT_SPIKES,
    SchemaIds,
    SpikeSettings,
)
from tickloom.sources.registry import Registry, find_incompatible_fields

_OFFSET_BLOCK_SIZE = 1 << 16


def count_frames(trade_log: DataFrame, registry: Registry) -> DataFrame:
    """Count records and bytes per arrival date, schema ID and frame status. Malformed headers get schema ID -1."""
    return (
        decode_trades(require_positions(trade_log), registry)
        .select(
            *POSITION_COLUMNS,
            timestamp_to_utc_date("arrived_at").alias("arrival_day"),
            coalesce("schema_id", lit(-1)).alias("schema_id"),
            "frame_status",
            coalesce(length("record_value"), lit(0)).alias("bytes"),
        )
        .distinct()
        .groupBy("arrival_day", "schema_id", "frame_status")
        .agg(count("*").alias("record_count"), F.sum("bytes").alias("byte_count"))
    )


def audit_partition_keys(
    trade_log: DataFrame, registry: Registry, schema_ids: SchemaIds = DEFAULT_SCHEMA_IDS
) -> DataFrame:
    """Report each partition's missing or mismatched keys, symbols shared with other partitions, and top symbol."""
    key_matches_symbol = col("record_key") == trade_key(schema_ids)
    symbol_stats = (
        decode_trades(require_positions(trade_log), registry)
        .filter(is_readable())
        .select(*POSITION_COLUMNS, "symbol", key_matches_symbol.alias("key_is_right"))
        .distinct()
        .groupBy("partition_id", "symbol")
        .agg(
            count("*").alias("record_count"),
            count_if(col("key_is_right").isNull()).alias("missing_keys"),
            count_if(~col("key_is_right")).alias("wrong_keys"),
        )
        .withColumn("is_split", count("*").over(Window.partitionBy("symbol")) > 1)
    )
    return symbol_stats.groupBy("partition_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("record_count", "missing_keys", "wrong_keys")
        ),
        count("*").alias("symbol_count"),
        count_if("is_split").alias("split_symbols"),
        min_by("symbol", struct(-col("record_count"), "symbol")).alias("top_symbol"),
        (F.max("record_count") / F.sum("record_count")).alias("top_share"),
    )


def find_offset_runs(log: DataFrame) -> DataFrame:
    """Find runs of consecutive offsets per topic and partition, with duplicate counts and the gap after each run.

    This is a gaps-and-islands query. Partial runs are found within blocks of offsets, then merged in descending
    offset order, which also gives each run the start offset of the next one.
    """
    partition_keys = ["partition_id", "topic"]
    block_row_number = row_number().over(
        Window.partitionBy("block", *partition_keys).orderBy("log_offset")
    )
    partial_runs = materialize(
        log.groupBy(*partition_keys, "log_offset")
        .agg((count("*") - 1).alias("repeats"))
        .withColumn("block", floor_to_multiple("log_offset", _OFFSET_BLOCK_SIZE))
        .withColumn("piece", col("log_offset") - (block_row_number - 1))
        .groupBy("block", *partition_keys, "piece")
        .agg(
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
            F.sum("repeats").alias("repeats"),
        )
        .withColumn("backwards", bitwise_not("last"))
    )
    gap_size = col("next_first") - col("last") - 1
    return (
        Series.of(partial_runs, partition_keys, ["backwards"])
        .fold(next_first=previous("first"))
        .fold(run=running_max(when(gap_size == 0, None).otherwise(col("backwards"))))
        .rows.groupBy("topic", "partition_id", "run")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("repeats").alias("repeated_rows"),
            max_by(gap_size, "last").alias("missing_after"),
        )
        .drop("run")
    )


def compute_retention_headroom(
    records: DataFrame, retention_ms: int = 2 * HOUR, limit_bytes: int = 256 << 20
) -> DataFrame:
    """Compute peak retained bytes and the headroom below ``limit_bytes`` per topic, partition and UTC day.

    Records need a ``topic``, a partition and offset, a timestamp ``at`` and a ``size``. Each adds its size on arrival
    and subtracts it on expiry, so retained bytes are a running sum, computed in parallel even for a hot partition.
    """
    partition_keys = ["partition_id", "topic"]
    micros = unix_micros("at")
    size = col("size")
    arrival_and_expiry = stack(
        lit(2), micros, size, lit(1), micros + 1000 * retention_ms, -size, lit(0)
    )
    size_deltas = materialize(
        require_positions(records)
        .distinct()
        .select(
            *partition_keys, arrival_and_expiry.alias("micros", "change", "records")
        )
        .groupBy(*partition_keys, "micros")
        .agg(
            F.sum("change").alias("change"),
            F.sum("records").alias("records"),
            F.sum(col("change") * col("records")).alias("bytes"),
        )
    )
    timestamp = timestamp_micros("micros")
    return (
        Series.of(size_deltas, partition_keys, ["micros"])
        .fold(load=running_sum("change"))
        .rows.filter(col("records") > 0)
        .groupBy(
            "topic", "partition_id", timestamp_to_utc_date(timestamp).alias("log_day")
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("byte_count"),
            F.max("load").alias("peak_bytes"),
            min_by(timestamp, struct(-col("load"), "micros")).alias("peak_at"),
            (limit_bytes - F.max("load")).alias("headroom_bytes"),
        )
    )


def assess_schema_compatibility(trade_log: DataFrame, registry: Registry) -> DataFrame:
    """Report compatibility, record count and incompatible fields for each pair of reader and writer trade schemas.

    Only headers are parsed, and schemas are compared once per writer schema found in the log.
    """
    schemas_by_id = registry.records(f"{TRADES_TOPIC}-value")
    writer_counts = (
        require_positions(trade_log)
        .select(*POSITION_COLUMNS, frame_schema_id("record_value").alias("writer_id"))
        .filter(col("writer_id").isin(list(schemas_by_id)))
        .distinct()
        .groupBy("writer_id")
        .agg(count("*").alias("record_count"))
    )

    @arrow_udf("array<struct<reader_id: bigint, blocking: array<string>>>")
    def check_compatibility(writer_ids: pa.Array) -> pa.Array:
        rows = [
            [
                (reader_id, find_incompatible_fields(reader, schemas_by_id[writer_id]))
                for reader_id, reader in schemas_by_id.items()
            ]
            for writer_id in writer_ids.to_pylist()
        ]
        return pa.array(
            rows,
            pa.list_(
                pa.struct(
                    [("reader_id", pa.int64()), ("blocking", pa.list_(pa.string()))]
                )
            ),
        )

    return writer_counts.select("*", inline(check_compatibility("writer_id"))).select(
        "reader_id",
        "writer_id",
        "record_count",
        (F.size("blocking") == 0).alias("readable"),
        array_join("blocking", ",").alias("blocking_fields"),
    )


def reconcile_alerts(
    output_log: DataFrame,
    registry: Registry,
    settings: SpikeSettings = DEFAULT_SPIKES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Reconcile published alerts against those recomputed from the published aggregates.

    Each discrepancy is labeled ``missing``, ``unexpected`` or ``different``; matching alerts are omitted.
    """
    windows, published_alerts = (
        decode_published_windows(output_log, registry, topic, settings.window_seconds)
        for topic in (AGGREGATES_TOPIC, ALERTS_TOPIC)
    )
    expected_alerts = filter_spikes(
        with_previous_window(windows), settings.threshold_pct
    )
    expected = col("due_percent")
    actual = col("published_percent")
    finding = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(
            (expected != actual)
            & (isnan(actual) | (F.abs(expected - actual) > tolerance)),
            "different",
        )
    )
    return (
        expected_alerts.withColumnRenamed("change_percent", "due_percent")
        .join(
            published_alerts.withColumnRenamed("change_percent", "published_percent"),
            ["bucket_ms", "symbol"],
            "full",
        )
        .select("symbol", "bucket_ms", finding.alias("finding"), expected, actual)
        .filter(col("finding").isNotNull())
    )
