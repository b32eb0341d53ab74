"""Streaming deduplication with minimal state."""

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros, unix_millis
from pyspark.sql.streaming.state import GroupState

from tickloom.functions.batches import coalesce_batches
from tickloom.functions.clock import HOUR, MINUTE, floor_div, millis_to_utc_date
from tickloom.sources.streams import Source
from tickloom.streaming.job import Locations, StreamJob
from tickloom.streaming.relay import SPAN_COLUMNS, TASK_ROWS, get_rows_per_slice
from tickloom.streaming.state import get_num_state_partitions, apply_with_state
from tickloom.streaming.windows import filter_on_time_trades

CLEAN_TRADES = "clean_trades"

_OFFSET_BLOCK_SIZE = 1 << 16


def trade_dedup_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    max_delay_ms: int = HOUR,
    max_lead_ms: int = MINUTE,
) -> StreamJob:
    """Deduplicate on-time trades, writing the first occurrence of each to ``clean_trades`` as soon as it arrives.

    Duplicates share a symbol, price, volume and trade time. A trade's state expires once a duplicate would be late.
    If its duplicates can only arrive in the same batch, that state would expire when the batch ends. Such trades are
    deduplicated within the batch, so only trades near a batch boundary use the state store.
    """
    job = StreamJob(spark, source, locations)
    key_cols = ["symbol", "price", "volume"]
    # Adding zero normalizes -0.0 to 0.0, so that numbers compare by value.
    normalized_cols = {name: col(name) + 0.0 for name in ("price", "volume")}
    trades = filter_on_time_trades(job, max_delay_ms, max_lead_ms).withColumns(
        normalized_cols
    )
    # Add one millisecond because Spark drops rows that fall exactly on the watermark.
    retention_ms = max_delay_ms + max_lead_ms + source.disorder_ms + 1
    # Filter on ``clock`` to prevent predicate pushdown below the watermark, which all trades must advance.
    clock_ms, (after_ms, before_ms) = unix_millis("clock"), (
        floor_div(name, 1000) for name in SPAN_COLUMNS
    )
    is_interior = (
        (clock_ms - max_lead_ms > after_ms) & (clock_ms + retention_ms < before_ms)
    ).eqNullSafe(True)
    interior_df = trades.where(is_interior).drop("clock", *SPAN_COLUMNS)
    boundary_df = (
        trades.withWatermark("clock", f"{retention_ms} milliseconds")
        .where(~is_interior)
        .drop(*SPAN_COLUMNS)
    )
    stateful_df = deduplicate_within_task(
        boundary_df, ["clock", *key_cols]
    ).dropDuplicates(["clock", *key_cols])
    deduped_df = stateful_df.drop("clock").unionByName(
        deduplicate_within_batch(interior_df, ["trade_ms", *key_cols])
    )
    job.write(CLEAN_TRADES, deduped_df, day=millis_to_utc_date("trade_ms"))
    return job


def deduplicate_within_task(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Partially deduplicate rows within each task, without a shuffle.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would be shuffled to a single task.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            yield from _keep_first_occurrences(chunk, key_cols)

    return df.mapInArrow(deduplicate_chunks, df.schema)


def deduplicate_within_batch(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Statelessly deduplicate each bounded batch of an ordered stream. Each task holds its partition in memory."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from _keep_first_occurrences(
                pa.Table.from_batches(partition_batches), key_cols
            )

    num_tasks = max(
        get_num_state_partitions(df.sparkSession),
        math.ceil(get_rows_per_slice(df) / TASK_ROWS),
    )
    return (
        deduplicate_within_task(df, key_cols)
        .repartition(num_tasks, *key_cols)
        .mapInArrow(deduplicate_partition, df.schema)
    )


def _keep_first_occurrences(
    table: pa.Table, key_cols: Sequence[str]
) -> list[pa.RecordBatch]:
    indexed_keys = table.select(key_cols).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    first_indices = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
        [("row", "min")]
    )
    is_first = np.zeros(len(table), bool)
    is_first[first_indices["row_min"].to_numpy()] = True
    return table.filter(is_first).to_batches()


def deduplicate_by_offset(log_df: DataFrame) -> DataFrame:
    """Keep the first delivery per topic, partition and offset, however late or out of order its duplicates arrive.

    A watermark would drop late records, and storing every offset would make state grow with the data. Offsets are
    dense, so a compressed bitmap per block tracks 65,536 of them in a few dozen bytes.
    """

    def drop_seen_offsets(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = (
            zlib.decompress(state.get[0])
            if state.exists
            else bytes(_OFFSET_BLOCK_SIZE // 8)
        )
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for batch in batches:
            slots, first_indices = np.unique(
                batch["log_offset"].to_numpy() % _OFFSET_BLOCK_SIZE, return_index=True
            )
            yield batch.iloc[first_indices[~seen[slots]]]
            seen[slots] = True
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    # Pass timestamps through pandas as integers to avoid time zone conversion.
    records = deduplicate_within_task(
        log_df, ["topic", "partition_id", "log_offset"]
    ).withColumns(
        {
            "emitted_at": unix_micros("emitted_at"),
            "block": floor_div("log_offset", _OFFSET_BLOCK_SIZE),
        }
    )
    blocks = records.groupBy("topic", "partition_id", "block")
    deduped_df = apply_with_state(
        blocks, drop_seen_offsets, records.schema.toDDL(), "seen binary"
    )
    return deduped_df.withColumn("emitted_at", timestamp_micros("emitted_at")).drop(
        "block"
    )
