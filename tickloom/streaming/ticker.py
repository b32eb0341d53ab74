"""Streaming ticker board with each symbol's last price and daily price range, volume and percent change.

An upsert appends a new row for the symbol with the next ``revision``, and readers select the highest revision per
symbol. The file sink provides exactly-once appends, so a replayed batch is not double-counted. Run
:func:`compact_board` periodically to keep the cost of a read to that of scanning one day's revisions.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by
from pyspark.sql.streaming.state import GroupState

from tickloom.functions.batches import coalesce_batches
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    TimeSemantics,
    floor_div,
    is_in_date_range,
    millis_to_utc_date,
    timestamp_to_utc_date,
)
from tickloom.functions.columns import percent_change
from tickloom.operators.cleaning import TRADE_ORDER, filter_positive_trades
from tickloom.operators.reuse import materialize
from tickloom.sources.store import Table
from tickloom.sources.streams import Source
from tickloom.streaming.job import Locations, StreamJob
from tickloom.streaming.state import apply_with_state

BOARD = "board"

_TICKER_STATS_SCHEMA = (
    "open_ms bigint, open_id bigint, open_price double, last_trade_ms bigint, last_id bigint, last_price double, "
    "min_price double, max_price double, total_volume double, trade_count bigint"
)


class Tally(NamedTuple):
    """Partial aggregate of trades for one symbol and UTC day."""

    open_ms: int
    open_id: int
    open_price: float
    last_trade_ms: int
    last_id: int
    last_price: float
    min_price: float
    max_price: float
    total_volume: float
    trade_count: int

    def merge(self, other: "Tally") -> "Tally":
        """Merge two aggregates, or keep the later one if their days differ. Merge order does not matter."""
        if self.last_trade_ms // DAY != other.last_trade_ms // DAY:
            return max(self, other)
        return Tally(
            *min(self[:3], other[:3]),
            *max(self[3:6], other[3:6]),
            min(self.min_price, other.min_price),
            max(self.max_price, other.max_price),
            self.total_volume + other.total_volume,
            self.trade_count + other.trade_count,
        )


def ticker_job(
    spark: SparkSession, source: Source, locations: Locations, max_lead_ms: int = MINUTE
) -> StreamJob:
    """Build a job that upserts each micro-batch's changed symbols into ``board``.

    Trades with an event time more than ``max_lead_ms`` after their arrival time are dropped. Trades are
    pre-aggregated before the shuffle, so each task sends only a few rows to a hot symbol's state.
    """
    job = StreamJob(spark, source, locations)
    partial_aggregates = (
        filter_positive_trades(job.input())
        .where(
            is_in_date_range("trade_ms")
            & (col("trade_ms") <= TimeSemantics.ARRIVAL.millis + max_lead_ms)
        )
        .select(
            "symbol",
            floor_div("trade_ms", DAY).alias("day_no"),
            *TRADE_ORDER,
            "price",
            "volume",
        )
        .mapInArrow(_aggregate_chunks, f"symbol string, {_TICKER_STATS_SCHEMA}")
    )
    state_schema = f"revision bigint, {_TICKER_STATS_SCHEMA}"
    revisions = apply_with_state(
        partial_aggregates.groupBy("symbol"),
        _update_ticker_state,
        output=f"symbol string, {state_schema}",
        state=state_schema,
    )
    job.write(BOARD, revisions, day=timestamp_to_utc_date(current_timestamp()))
    return job


def read_board(job: StreamJob) -> DataFrame:
    """Return the latest ticker statistics for each symbol."""
    output_columns = [
        "last_trade_ms",
        "last_price",
        "open_price",
        "min_price",
        "max_price",
        "total_volume",
        "trade_count",
    ]
    move_percent = percent_change("open_price", "last_price").alias("move_percent")
    return _get_latest_revisions(job).select(
        "symbol",
        millis_to_utc_date("last_trade_ms").alias("trade_day"),
        *output_columns,
        move_percent,
    )


def compact_board(job: StreamJob) -> None:
    """Snapshot the latest revisions so readers can skip earlier day partitions. Safe to call while the job runs."""
    latest_revisions = materialize(_get_latest_revisions(job))
    if last_day := latest_revisions.agg(F.max("day")).first()[0]:
        _get_compacted_table(job).replace(
            latest_revisions, resume_from=last_day.isoformat()
        )


def _get_compacted_table(job: StreamJob) -> Table:
    return Table(job.spark, f"{job.locations.output}/compacted_{BOARD}")


def _get_latest_revisions(job: StreamJob) -> DataFrame:
    revisions, compacted = job.table(BOARD).snapshot(job.spark), _get_compacted_table(
        job
    )
    if compacted.version:
        revisions = revisions.where(
            col("day") >= compacted.marks["resume_from"]
        ).unionByName(compacted.read())
    return revisions.groupBy("symbol").agg(
        *(max_by(name, "revision").alias(name) for name in revisions.columns[1:])
    )


def _aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each chunk of a partition's trades into one :class:`Tally` row per symbol and day."""
    first_last_aggs = [
        (column, agg_func)
        for agg_func in ("first", "last")
        for column in (*TRADE_ORDER, "price")
    ]
    aggs = [
        *first_last_aggs,
        ("price", "min"),
        ("price", "max"),
        ("volume", "sum"),
        ("price", "count"),
    ]
    column_mapping = {"symbol": "symbol"} | {
        f"{column}_{agg_func}": name
        for (column, agg_func), name in zip(aggs, Tally._fields)
    }
    for chunk in coalesce_batches(batches):
        sorted_chunk = chunk.sort_by([(column, "ascending") for column in TRADE_ORDER])
        partial_aggregates = sorted_chunk.group_by(
            ["symbol", "day_no"], use_threads=False
        ).aggregate(aggs)
        yield from partial_aggregates.select(list(column_mapping)).rename_columns(
            column_mapping
        ).to_batches()


def _update_ticker_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge partial aggregates into a symbol's state and emit the next revision if the state changed."""
    revision, previous_stats = (
        (state.get[0], Tally(*state.get[1:])) if state.exists else (0, None)
    )
    partial_aggregates = (
        Tally(*row[1:])
        for batch in batches
        for row in batch.itertuples(index=False, name=None)
    )
    updated_stats = reduce(
        Tally.merge, partial_aggregates, previous_stats or next(partial_aggregates)
    )
    if updated_stats != previous_stats:
        state.update((revision + 1, *updated_stats))
        yield pd.DataFrame(
            [(*key, revision + 1, *updated_stats)],
            columns=["symbol", "revision", *Tally._fields],
        )
