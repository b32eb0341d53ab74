"""Feed ingestion for the live system: parse a stream of raw messages into trades."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.functions.clock import timestamp_to_utc_date
from tickloom.operators import feed
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    Framing,
    partition_for_key,
    record_columns,
    record_value,
    trade_key,
)
from tickloom.schemas import TRADES_TOPIC
from tickloom.settings import DEFAULT_SCHEMA_IDS, DEFAULT_SPIKES, SpikeSettings
from tickloom.sources.streams import KafkaTopic, Source
from tickloom.streaming.alerts import QUARANTINE, trade_alerts_job
from tickloom.streaming.job import Locations, StreamJob

ERRORS = "errors"


def publish_job(
    spark: SparkSession,
    source: Source,
    locations: Locations,
    framing: Framing = DEFAULT_SCHEMA_IDS,
    kafka: KafkaTopic | None = None,
    instruments: DataFrame | None = None,
    partitions: int = 8,
) -> StreamJob:
    """Append each trade as a framed record to the topic ``trades``, and write each failed message to ``errors``.

    The topic is a folder in the ``trade_log`` format. Records are partitioned by symbol, with contiguous, immutable
    offsets assigned in arrival order. If ``instruments`` is given, only basket symbols are published. If ``kafka``
    is given, the records are also sent to that topic.
    """
    key_value_cols = trade_key(framing), record_value(TRADES_TOPIC, framing)
    job = StreamJob(spark, source, locations)
    elements = feed.forwarded_elements(
        job.input().withColumnRenamed("received_at", "arrived_at")
    )
    filtered_df = (
        elements
        if instruments is None
        else _filter_basket_and_rejects(elements, instruments)
    )
    partitioned_df = filtered_df.select("*", partition_for_key("symbol", partitions))
    job.pin(partitions=partitions)
    order_cols = ["arrived_at", "message_id", "element_no"]
    job.write_sections(
        "parsed",
        partitioned_df,
        section=when(feed.is_trade(), "forwarded").otherwise(ERRORS),
        day=timestamp_to_utc_date("arrived_at"),
        columns={
            "forwarded": ["partition_id", *order_cols, *record_columns(TRADES_TOPIC)],
            ERRORS: [
                "message_id",
                "connection_id",
                "arrived_at",
                "raw_text",
                "element_no",
                "reason",
            ],
        },
    )
    output_cols = [
        "message_id",
        "element_no",
        "symbol",
        *POSITION_COLUMNS,
        *key_value_cols,
        "arrived_at",
    ]
    job.write_log(
        TRADES_TOPIC,
        "forwarded",
        ["partition_id"],
        order_cols,
        lambda df: df.select(output_cols),
    )
    if kafka:
        job.publish(job.follow(TRADES_TOPIC), kafka)
    return job


def basket_feed_job(
    spark: SparkSession, source: Source, instruments: DataFrame, locations: Locations
) -> StreamJob:
    """Write valid basket trades to ``trades``, and invalid messages and elements to ``quarantine``."""
    job = StreamJob(spark, source, locations)
    elements = feed.checked_elements(job.input()).withColumnRenamed(
        "received_at", "arrived_at"
    )
    job.write_sections(
        "received",
        _filter_basket_and_rejects(elements, instruments),
        section=when(feed.is_trade(), TRADES_TOPIC).otherwise(QUARANTINE),
        day=timestamp_to_utc_date("arrived_at"),
        columns={
            TRADES_TOPIC: feed.select_trades(elements).columns,
            QUARANTINE: feed.select_rejects(elements).columns,
        },
    )
    return job


def _filter_basket_and_rejects(
    elements: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Keep trades for basket symbols, along with all rejected rows."""
    basket = instruments.filter("in_basket").select("symbol", "in_basket")
    return (
        elements.join(basket, "symbol", "left")
        .filter(col("in_basket") | ~feed.is_trade())
        .select(elements.columns)
    )


@dataclass(frozen=True)
class LiveSystem:
    """The feed job and the alert job. They share only the ``trades`` folder, so they can run independently."""

    publisher: StreamJob
    detector: StreamJob

    def catch_up(self) -> "LiveSystem":
        self.publisher.catch_up()
        self.detector.catch_up()
        return self

    def finish(self) -> "LiveSystem":
        self.publisher.finish()
        self.detector.finish()
        return self


def live_system(
    spark: SparkSession,
    source: Source,
    instruments: DataFrame,
    locations: Locations,
    settings: SpikeSettings = DEFAULT_SPIKES,
) -> LiveSystem:
    """Build the pipeline from raw messages to the basket's ``trades``, ``price_aggregates`` and ``alerts``."""
    publisher = basket_feed_job(spark, source, instruments, locations)
    trades_source = replace(
        publisher.table(TRADES_TOPIC), disorder_ms=source.disorder_ms
    )
    return LiveSystem(
        publisher, trade_alerts_job(spark, trades_source, locations, settings)
    )
