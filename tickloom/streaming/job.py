"""Streaming jobs: groups of queries that share an output folder and a checkpoint folder.

Every table is written by Spark's file sink, whose commit log makes batch replays idempotent. A downstream query
streams from the upstream query's table, so nothing is recomputed and each query resumes independently.

Watermarked queries never read the source directly. An ingestion query persists all available source data, and a
:mod:`~tickloom.streaming.relay` publishes it in bounded batches in arrival order, so the watermark drops no rows.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.folders import Folder, new_work_folder
from tickloom.sources.streams import FolderSource, KafkaTopic, Source, listing_per_core
from tickloom.streaming.relay import (
    SPAN_COLUMNS,
    SliceStrategy,
    Relay,
    assign_log_offsets,
    slice_by_arrival,
)
from tickloom.streaming.state import state_defaults


@dataclass(frozen=True)
class Locations:
    """A job's output and checkpoint paths. Both must be on storage shared by all executors."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, base_path: str) -> "Locations":
        """Return output and checkpoint locations under a common base path."""
        return cls(f"{base_path}/tables", f"{base_path}/checkpoint")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Locations":
        """Return new locations in the shared folder, for a run with no existing state."""
        return cls.under(new_work_folder(spark, purpose))


@dataclass(eq=False)
class _Stage:
    """A group of independent queries and their optional upstream relay."""

    relay: Relay | None = None
    writers: list[DataStreamWriter] = field(default_factory=list)
    ticks: Folder | None = None
    grid_ms: int = 1
    ahead_ms: int = 0


class StreamJob:
    """Declare tables with :meth:`write`, then run with :meth:`catch_up`, :meth:`finish` or :func:`run_live`."""

    def __init__(
        self, spark: SparkSession, source: Source, locations: Locations
    ) -> None:
        self.spark = spark
        self.source = source
        self.locations = locations
        self._stages = [_Stage()]
        self._tables: dict[str, FolderSource] = {}
        self._arrivals: Relay | None = None

    def input(self) -> DataFrame:
        """Read the job's source as a stream."""
        return self.source.stream(self.spark)

    def ordered_input(
        self, df: DataFrame | None = None, clock: Column | None = None
    ) -> DataFrame:
        """Write the input, or a ``df`` derived from it, to ``arrivals`` and stream it via :meth:`in_arrival_order`."""
        self.write("arrivals", self.input() if df is None else df)
        return self.in_arrival_order("arrivals", clock)

    def in_arrival_order(self, name: str, clock: Column | None = None) -> DataFrame:
        """Stream one of this job's tables in bounded batches, ordered so that none falls behind the watermark.

        If the watermark's ``clock`` is given, add ``SPAN_COLUMNS``: all arrivals within a row's span are in its batch.
        """
        schema = self._tables[name].schema + "".join(
            f", {column} bigint" for column in SPAN_COLUMNS if clock is not None
        )
        queue = FolderSource(f"{self.locations.checkpoint}/ordered-{name}", schema)
        self._arrivals = self._relay(
            name, slice_by_arrival(self.source.disorder_ms, clock), queue
        )
        return queue.stream(self.spark)

    def notes(self, name: str) -> Folder:
        """Return a folder for job metadata that must persist across restarts, separate from query state."""
        folder = Folder(self.spark, f"{self.locations.checkpoint}/notes/{name}")
        folder.create()
        return folder

    def remember(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute and persist a JSON-serializable value on the job's first start, and reuse it on every restart."""
        metadata_folder = self.notes("first-start")
        if not metadata_folder.find(f"{name}.json"):
            metadata_folder.write_note(f"{name}.json", compute_value())
        return metadata_folder.read_note(f"{name}.json")

    def pin(self, **settings: int) -> None:
        """Persist settings that the checkpointed state depends on, and raise if they change on restart."""
        for name, value in settings.items():
            if (
                stored_value := self.remember(name, lambda value=value: value)
            ) != value:
                raise ValueError(
                    f"{self.locations.checkpoint} was started with {name}={stored_value}, not {value}"
                )

    def closing_ticks(self, interval_ms: int, ahead_ms: int = 0) -> DataFrame:
        """Return a stream with one ``clock`` row per finish or idle timeout, to advance a watermark without data.

        Each tick is ``ahead_ms`` past the end of the ``interval_ms`` window containing the latest arrival.
        """
        stage = self._stages[-1]
        stage.ticks, stage.grid_ms, stage.ahead_ms = (
            self.notes(f"ticks-{len(self._stages)}"),
            interval_ms,
            ahead_ms,
        )
        ticks = self.spark.readStream.schema("millis bigint").json(stage.ticks.location)
        return ticks.select(timestamp_millis("millis").alias("clock"))

    def write(self, name: str, df: DataFrame, **partition_cols: Column) -> None:
        """Append ``df`` to the named table, partitioned by any columns given, such as ``day=...``."""
        df = df.withColumns(partition_cols)
        schema = df.schema.toNullable().toDDL()
        table = self._tables[name] = FolderSource(
            f"{self.locations.output}/{name}", schema, sliced=False
        )
        Folder(self.spark, table.location).create()
        writer = df.writeStream.format("parquet").option("path", table.location)
        self._add(
            name, writer.partitionBy(*partition_cols) if partition_cols else writer
        )

    def write_sections(
        self,
        name: str,
        df: DataFrame,
        section: Column,
        day: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Write several tables in a single pass and commit, as the partitions ``<name>/section=<table>``.

        ``section`` gives each row's target table, and ``columns`` maps each table to its columns.
        """
        self.write(name, df, section=section, day=day)
        for table, column_names in columns.items():
            schema = df.select(*column_names).schema.toNullable().toDDL()
            self._tables[table] = FolderSource(
                f"{self.locations.output}/{name}/section={table}", schema
            )

    def write_log(
        self,
        name: str,
        table: str,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Assign offsets to the rows of one of this job's tables, apply ``transform`` and append them to a topic."""
        records = transform(
            self.spark.createDataFrame(
                [], f"{self._tables[table].schema}, log_offset bigint"
            )
        )
        self._tables[name] = FolderSource(
            f"{self.locations.output}/{name}", records.schema.toNullable().toDDL()
        )
        self._relay(
            table,
            assign_log_offsets(partition_cols, order_cols, transform),
            self._tables[name],
        )

    def publish(self, records: DataFrame, topic: KafkaTopic) -> None:
        """Send framed records to a Kafka topic."""
        self._add(f"kafka-{topic.topic}", topic.writer(records))

    def follow(self, name: str) -> DataFrame:
        """Stream one of this job's tables. Queries declared from here on run after the query that writes it."""
        self._stages.append(_Stage())
        return self._tables[name].stream(self.spark)

    def table(self, name: str) -> FolderSource:
        """Return one of this job's tables as a source for another job."""
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Return the rows committed to a table so far."""
        return self._tables[name].snapshot(self.spark).drop("day", "stored_at")

    def start(self, interval: str = "5 seconds") -> list[StreamingQuery]:
        """Start all queries and leave them running. Only supported for jobs without a relay."""
        if any(stage.relay for stage in self._stages):
            raise RuntimeError(
                "this job orders its rows between its queries; run it with run_live"
            )
        writers = (writer for stage in self._stages for writer in stage.writers)
        return self._start(
            [writer.trigger(processingTime=interval) for writer in writers]
        )

    def catch_up(self) -> "StreamJob":
        """Process all available data and stop. Open windows stay open for the next run."""
        self._work_off(closes=lambda stage: False)
        return self

    def finish(self) -> "StreamJob":
        """Process all available data, close the remaining windows and stop. Use only when the source is idle.

        The job can be restarted. Rows that belong to the closed windows are then treated as arriving after them.
        """
        self._work_off(closes=lambda stage: True)
        return self

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Keep the job's queries running, and yield a function that ingests the data received since its last call.

        Queries upstream of the first relay are stateless. They run once per call, which guarantees that the relay
        sees all available source data. Windows close automatically once the feed has been idle for long enough.
        """
        first_relay_index = next(
            (index for index, stage in enumerate(self._stages) if stage.relay), 0
        )
        with ExitStack() as stack:
            stack.enter_context(listing_per_core(self.spark))
            queries = {}
            for stage in self._stages[first_relay_index:]:
                queries[stage] = self._start(
                    [
                        writer.trigger(processingTime="1 second")
                        for writer in stage.writers
                    ]
                )
                stack.callback(stop_all, queries[stage])

            def process_stage(stage: _Stage) -> None:
                if stage not in queries:
                    self._drain(stage)
                for query in queries.get(stage, ()):
                    if not query.isActive:
                        raise query.exception() or RuntimeError(
                            "a query of the job has been stopped"
                        )
                    if first_relay_index:
                        query.processAllAvailable()

            def is_idle(stage: _Stage) -> bool:
                return (
                    self._arrivals.idle_ms
                    > stage.grid_ms + stage.ahead_ms + self.source.disorder_ms
                )

            yield lambda: self._advance(self._stages, process_stage, is_idle)

    def _work_off(self, closes: Callable[[_Stage], bool]) -> None:
        """Drain the stages in order. Archive slices after the last stage, when no query is listing them."""

        def process_stage(stage: _Stage) -> None:
            self._drain(stage)
            if self._arrivals and stage is self._stages[-1]:
                self._arrivals.shelve()

        with listing_per_core(self.spark):
            self._advance(self._stages, process_stage, closes)

    def _advance(
        self,
        stages: list[_Stage],
        process_stage: Callable[[_Stage], None],
        closes: Callable[[_Stage], bool],
    ) -> None:
        """Process each relay slice through all downstream stages before publishing the next one."""
        for stage_index, stage in enumerate(stages):
            for slice_index, slice_path in enumerate(
                stage.relay.take_turn() if stage.relay else ()
            ):
                if slice_index:
                    process_stage(stage)
                    self._advance(
                        stages[stage_index + 1 :], process_stage, lambda _: False
                    )
                stage.relay.hand_on(slice_path)
            if stage.ticks and "latest_us" in self._arrivals.marks and closes(stage):
                self._tick(stage)
            process_stage(stage)

    def _tick(self, stage: _Stage) -> None:
        markers = self._arrivals.marks
        tick_ms = (
            markers["latest_us"] // 1000 // stage.grid_ms + 1
        ) * stage.grid_ms + stage.ahead_ms
        if stage.ticks.find(f"{tick_ms}.json"):
            return
        if stage.relay is self._arrivals:
            stage.relay.mark(
                closed_us=max(
                    markers["closed_us"], 1000 * (tick_ms - self.source.disorder_ms)
                )
            )
        stage.ticks.write_note(f"{tick_ms}.json", {"millis": tick_ms})

    def _relay(
        self, table: str, strategy: SliceStrategy, target: FolderSource
    ) -> Relay:
        relay = Relay(
            self._tables[table],
            strategy,
            self.notes(f"relay-{table}"),
            Folder(self.spark, target.location),
        )
        self._stages.append(_Stage(relay))
        return relay

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        self._stages[-1].writers.append(
            writer.option("checkpointLocation", f"{self.locations.checkpoint}/{name}")
        )

    def _start(
        self, writers: list[DataStreamWriter], short_lived: bool = False
    ) -> list[StreamingQuery]:
        queries = []
        with state_defaults(self.spark, short_lived):
            try:
                for writer in writers:
                    queries.append(writer.start())
            except BaseException:
                stop_all(queries)
                raise
        return queries

    def _drain(self, stage: _Stage) -> None:
        queries = self._start(
            [writer.trigger(availableNow=True) for writer in stage.writers],
            short_lived=True,
        )
        try:
            for query in queries:
                query.awaitTermination()
                if query.lastProgress is None:
                    raise RuntimeError("a query of the job has been stopped")
        finally:
            stop_all(queries)


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def run_live(
    *jobs: StreamJob,
    pause_seconds: float = 2.0,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Poll the jobs for new source data, in the order given, until one fails or ``until`` returns True."""
    with ExitStack() as stack:
        pollers = [stack.enter_context(job.running()) for job in jobs]
        while not until():
            for poll in pollers:
                poll()
            time.sleep(pause_seconds)


def get_latest_arrival(spark: SparkSession, source: Source) -> int | None:
    """Return the maximum ``arrived_at`` in the source, in Unix microseconds."""
    return source.snapshot(spark).agg(unix_micros(F.max("arrived_at"))).first()[0]
