"""Copy the short-retention output topics into durable tables, so that daily reports cover complete days."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import millis_to_utc_date, timestamp_to_utc_date
from tickloom.operators.wire import (
    POSITION_COLUMNS,
    decode_by_topic,
    emission_bucket,
    is_readable,
)
from tickloom.schemas import AGGREGATES_TOPIC, ALERTS_TOPIC
from tickloom.settings import WINDOW_SECONDS
from tickloom.sources.registry import Registry
from tickloom.sources.streams import Source
from tickloom.streaming.alerts import QUARANTINE
from tickloom.streaming.dedup import deduplicate_by_offset
from tickloom.streaming.job import Locations, StreamJob

RECORDS = "records"
OUTPUT_TOPICS = (AGGREGATES_TOPIC, ALERTS_TOPIC)


def output_landing_job(
    spark: SparkSession,
    source: Source,
    registry: Registry,
    locations: Locations,
    window_seconds: int = WINDOW_SECONDS,
) -> StreamJob:
    """Deduplicate and decode records into ``records``, then route each to its topic's table or to ``quarantine``."""
    job = StreamJob(spark, source, locations)
    raw_cols = ["topic", *POSITION_COLUMNS, "record_value", "emitted_at"]
    job.write(
        RECORDS,
        decode_by_topic(
            deduplicate_by_offset(job.input().select(raw_cols)), registry, OUTPUT_TOPICS
        ),
    )

    records = job.follow(RECORDS)
    bucket = emission_bucket(window_seconds).alias("bucket_ms")
    for topic in OUTPUT_TOPICS:
        topic_df = records.filter(is_readable() & (col("topic") == topic)).select(
            *POSITION_COLUMNS, bucket, f"{topic}.*"
        )
        job.write(topic, topic_df, day=millis_to_utc_date("bucket_ms"))
    quarantine_df = records.filter(~is_readable()).select(
        *raw_cols, col("frame_status").alias("reason")
    )
    job.write(QUARANTINE, quarantine_df, day=timestamp_to_utc_date("emitted_at"))
    return job
