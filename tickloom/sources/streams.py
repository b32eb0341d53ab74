"""Streaming sources: folders of incoming Parquet or text files, and Kafka topics.

A source's backlog may be in any order. New rows should be at most ``disorder_ms`` older than the rows before them;
windows stay open that much longer. Rows beyond this allowed lateness are treated as arriving when the job reads them.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES
from tickloom.sources.folders import Folder
from tickloom.sources.lines import with_line_positions
from tickloom.sources.tables import table_path

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class FolderSource:
    """A source of Parquet files, read oldest first with at most ``batch_limit`` files per micro-batch.

    A location that ends in ``/section=<name>`` is one of several tables that a stream commits together. It is read
    through the parent folder, whose metadata log lists the committed files. ``sliced`` enables support for
    ``slice=<name>`` partition folders.
    """

    location: str
    schema: str
    batch_limit: int | None = None
    disorder_ms: int = 0
    sliced: bool = True

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _file_reader(spark, self.batch_limit)
        # Spark streams only from folders and glob patterns, so a single file needs a glob that matches only that file.
        parent, slash, name = self.location.rpartition("/")
        is_file = Folder(spark, self.location).is_file()
        return self._load(
            reader, f"{parent}{slash}{{{name}}}" if is_file else self.location
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the source's current contents as a batch DataFrame."""
        return self._load(spark.read, self.location)

    def files(self, spark: SparkSession) -> list[str]:
        """Return the paths of the files currently in the source."""
        name = self.location.rstrip("/").rpartition("/")[2]
        paths = map(unquote, self.snapshot(spark).inputFiles())
        return [
            path
            for path in paths
            if not name.startswith("section=") or f"/{name}/" in path
        ]

    def _load(
        self, reader: DataFrameReader | DataStreamReader, location: str
    ) -> DataFrame:
        parent, _, name = location.rstrip("/").rpartition("/")
        if not name.startswith("section="):
            return (
                reader.schema(self.schema + ", slice string" * self.sliced)
                .parquet(location)
                .drop("slice")
            )
        sections = reader.schema(f"{self.schema}, section string, day date").parquet(
            parent
        )
        return sections.filter(col("section") == name.removeprefix("section=")).drop(
            "section"
        )


@dataclass(frozen=True)
class TextCapture:
    """A source of recorded feed messages in JSON Lines files that are rotated every few seconds.

    Files of any size are read line by line. The message ID is derived from the file name and line position, and
    increases within a file. The file's modification time is used as ``received_at``.
    """

    location: str
    connection_id: int = 0
    batch_limit: int | None = None
    disorder_ms: int = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            _file_reader(spark, self.batch_limit).text(self.location, lineSep="\n")
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the messages recorded so far as a batch DataFrame."""
        return self._messages(spark.read.text(self.location, lineSep="\n"))

    def _messages(self, text_df: DataFrame) -> DataFrame:
        base_id = shiftright(xxhash64(lit(self.connection_id), "file_name"), 1)
        return with_line_positions(text_df).select(
            (base_id + col("place")).alias("message_id"),
            lit(self.connection_id).cast("long").alias("connection_id"),
            col("modified_at").alias("received_at"),
            regexp_replace("value", r"\r\z", "").alias("raw_text"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read at most ``batch_limit`` records per micro-batch. Requires Spark's Kafka connector package.

    ``table`` names the standard table whose schema the records are mapped to; see :func:`from_kafka`.
    """

    servers: str
    topic: str
    table: str = "trade_log"
    batch_limit: int | None = None
    disorder_ms: int = 5000
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        limit = _limit_option("maxOffsetsPerTrigger", self.batch_limit)
        options = self._options(
            subscribe=self.topic, startingOffsets=self.starting_offsets, **limit
        )
        return from_kafka(
            spark.readStream.format("kafka").options(**options).load(), self.table
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the topic's retained records as a batch DataFrame."""
        return from_kafka(
            spark.read.format("kafka")
            .options(**self._options(subscribe=self.topic))
            .load(),
            self.table,
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer for framed records. Delivery is at-least-once, so a failure may cause duplicates."""
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.topic))
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Source = FolderSource | TextCapture | KafkaTopic


def _limit_option(option: str, value: int | None) -> dict[str, str]:
    return {option: str(value)} if value else {}


def _file_reader(spark: SparkSession, batch_limit: int | None) -> DataStreamReader:
    # By default, Spark ignores new files that are more than a week older than the newest file.
    return spark.readStream.options(
        maxFileAge="36500d", **_limit_option("maxFilesPerTrigger", batch_limit)
    )


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """List files with one task per core instead of one per file, unless the session sets its own listing parallelism.

    Each micro-batch adds one file per partition and day to a table. Readers take this setting from the session itself,
    not from their query's copy, so it must stay set while they run.
    """
    if is_unset := spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_CONF)


def get_table_source(data_dir: str, name: str) -> FolderSource:
    """Return a streaming source for a standard table, with its existing rows as the backlog."""
    return FolderSource(table_path(data_dir, name), INPUT_TABLES[name])


def from_kafka(kafka_rows: DataFrame, table: str) -> DataFrame:
    """Map rows from Spark's Kafka source to the ``trade_log``, ``output_log`` or ``feed_messages`` schema.

    For ``feed_messages``, each partition represents one connection, and the message ID combines partition and offset.
    """
    partition = col("partition").cast("long")
    offset = col("offset")
    timestamp = col("timestamp")
    projections = {
        "trade_log": [partition, offset, "key", "value", timestamp],
        "output_log": ["topic", partition, offset, "value", timestamp],
        "feed_messages": [
            shiftleft(partition, 48) + offset,
            partition,
            timestamp,
            col("value").cast("string"),
        ],
    }
    if table not in projections:
        raise ValueError(
            f"a topic can stand for {', '.join(projections)}, but not for {table}"
        )
    return kafka_rows.select(projections[table]).toDF(
        *StructType.fromDDL(INPUT_TABLES[table]).names
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Map framed records to the columns of Spark's Kafka sink. Without a ``record_key`` column they are unkeyed."""
    kafka_columns = [
        name for name in ("key", "value") if f"record_{name}" in records.columns
    ]
    return records.select([col(f"record_{name}").alias(name) for name in kafka_columns])
