"""Batch steps that order or number rows between two streams, since streaming queries cannot sort.

Each relay run reads the files committed upstream since the previous run, stages their rows as slices, and writes a
commit log entry. Only then are the slices published, each by renaming its folder. A run interrupted before the commit
has no effect, and one interrupted after it is completed by the next run.
"""

import math
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    lpad,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from tickloom.functions.clock import timestamp_literal
from tickloom.operators.series import Series
from tickloom.sources.folders import Folder
from tickloom.sources.streams import FolderSource
from tickloom.streaming.state import get_num_state_partitions

BATCH_ROWS_CONF = "spark.tickloom.batchRows"
# Every batch restarts each query and runs a task per state partition, so it needs enough rows to amortize that cost.
TASK_ROWS = 1 << 20
# Exclusive bounds, in Unix microseconds. A slice contains every row that ever arrives between them.
SPAN_COLUMNS = ("whole_after_us", "whole_before_us")
# Small row groups let all cores read a slice in parallel, even if it has few files.
_ROW_GROUP_BYTES = 4 << 20
_MAX_TOPIC_PARTITIONS = 10_000

ProgressMarkers = Mapping[str, Any]
# Takes new rows and the current markers; returns the rows with a ``slice`` number, and the markers to update.
SliceStrategy = Callable[
    [DataFrame, ProgressMarkers], tuple[DataFrame, ProgressMarkers]
]


class Relay:
    """Copies ``source`` to the ``target`` folder, tracking staged slices and progress in ``commit_log``."""

    def __init__(
        self,
        source: FolderSource,
        strategy: SliceStrategy,
        commit_log: Folder,
        target: Folder,
    ) -> None:
        self._source = source
        self._arrange = strategy
        self._notes = commit_log
        self._target = target
        self._turns = 0
        self._taken = set()
        self._drafts = []
        self._last_input = time.monotonic()
        self.marks: ProgressMarkers = {}
        target.create()

    @property
    def idle_ms(self) -> float:
        """Milliseconds since new rows were last received."""
        return 1000 * (time.monotonic() - self._last_input)

    def take_turn(self) -> list[str]:
        """Stage new source files as slices, and return the paths of all unpublished slices in order."""
        while self._notes.find(name := f"{self._turns:010d}.json"):
            self._apply(self._notes.read_note(name))
        spark = self._notes.spark
        if new_files := sorted(set(self._source.files(spark)) - self._taken):
            sliced_df, markers = self._arrange(
                spark.read.schema(self._source.schema).parquet(*new_files), self.marks
            )
            staging_id = f"{self._turns:010d}-{uuid.uuid4().hex[:12]}"
            slice_id = concat(
                lit(f"{self._turns:010d}-"), lpad(col("slice").cast("string"), 8, "0")
            )
            writer = sliced_df.withColumn("slice", slice_id).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.partitionBy("slice").parquet(
                f"{self._target.location}/_drafts/{staging_id}"
            )
            self._record({"files": new_files, "drafts": [staging_id], "marks": markers})
            self._last_input = time.monotonic()
        pending = {
            staging_id: self._target.find(f"_drafts/{staging_id}/slice=*")
            for staging_id in self._drafts
        }
        self._drafts = [staging_id for staging_id, slices in pending.items() if slices]
        return [name for slices in pending.values() for name in slices]

    def hand_on(self, slice_path: str) -> None:
        self._target.move(slice_path, slice_path.rpartition("/")[2])

    def shelve(self) -> None:
        """Archive consumed slices so that later batches do not list their files again.

        Call this after all readers have run and stopped. A reader's first batch may only replay an interrupted one, so
        a slice is kept until the second call. The latest slice is always kept, since readers look it up on restart.
        """
        slices = self._target.find("slice=*")
        last_offered = self.marks.get("offered", "")
        Folder(self._target.spark, f"{self._target.location}/_read").create()
        for name in slices[:-1]:
            if name <= last_offered:
                self._target.move(name, f"_read/{name}")
        if slices and slices[-1] != last_offered:
            self.mark(offered=slices[-1])

    def mark(self, **markers: Any) -> None:
        """Update progress markers between runs."""
        self._record({"files": [], "drafts": [], "marks": markers})

    def _record(self, entry: dict) -> None:
        self._notes.write_note(f"{self._turns:010d}.json", entry)
        self._apply(entry)

    def _apply(self, entry: dict) -> None:
        self._turns += 1
        self._taken.update(entry["files"])
        self._drafts += entry["drafts"]
        self.marks = {**self.marks, **entry["marks"]}


def get_rows_per_slice(df: DataFrame) -> int:
    """Return the target number of rows per slice."""
    return int(
        df.sparkSession.conf.get(
            BATCH_ROWS_CONF, str(get_num_state_partitions(df.sparkSession) * TASK_ROWS)
        )
    )


def slice_by_arrival(disorder_ms: int, clock: Column | None = None) -> SliceStrategy:
    """Split rows by ``arrived_at`` into ordered slices of about :func:`get_rows_per_slice` rows, even if files overlap.

    ``closed_us`` is the time up to which downstream windows may have closed. A row in a later run with an earlier
    timestamp has effectively just arrived. Its timestamp is clamped to that marker, so it falls in an open window.

    If the reader's watermark ``clock`` is given, rows get their slice's ``SPAN_COLUMNS``, never ahead of that clock.
    """

    def assign_slices(
        df: DataFrame, markers: ProgressMarkers
    ) -> tuple[DataFrame, ProgressMarkers]:
        closed_us, prev_latest_us = markers.get("closed_us", 0), markers.get(
            "latest_us", -(2**63)
        )
        df = df.withColumn(
            "arrived_at", greatest("arrived_at", timestamp_literal(closed_us))
        )
        max_clock = (
            lit(0)
            if clock is None
            else coalesce(unix_micros(F.max(clock)), lit(prev_latest_us))
        )
        row_count, latest_us, max_clock_us = df.agg(
            count("*"), unix_micros(F.max("arrived_at")), max_clock
        ).first()
        if not row_count:
            return df.withColumn("slice", lit(0)), {}
        latest_us = max(latest_us, prev_latest_us)
        closed_us = max(closed_us, latest_us - 1000 * disorder_ms)
        bounds = _compute_slice_boundaries(
            df, math.ceil(row_count / get_rows_per_slice(df))
        )
        sliced_df = _repartition_slices(
            df.withColumn("slice", _assign_slice_number(df, bounds)), len(bounds) + 1
        )
        if clock is not None:
            starts = [max(start, prev_latest_us) for start in (prev_latest_us, *bounds)]
            ends = [min(end, closed_us, max_clock_us) for end in (*bounds, closed_us)]
            span_exprs = (
                lit(times).cast("array<bigint>")[col("slice")]
                for times in (starts, ends)
            )
            sliced_df = sliced_df.withColumns(dict(zip(SPAN_COLUMNS, span_exprs)))
        return sliced_df, {"latest_us": latest_us, "closed_us": closed_us}

    return assign_slices


def _compute_slice_boundaries(df: DataFrame, num_slices: int) -> list[int]:
    """Return the arrival times that split the rows into equal-sized slices, to within two percent."""
    if num_slices == 1:
        return []
    quantiles = [index / num_slices for index in range(1, num_slices)]
    return df.agg(
        percentile_approx(unix_micros("arrived_at"), quantiles, 100 * num_slices)
    ).first()[0]


def _assign_slice_number(df: DataFrame, bounds: Sequence[int]) -> Column:
    """Return each row's slice number. Rows exactly on a boundary are hashed across adjacent slices to avoid skew."""

    def binary_search(micros: Column, low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        left = binary_search(micros, low, middle)
        right = binary_search(micros, middle + 1, high)
        return when(micros <= bounds[middle], left).otherwise(right)

    if not bounds:
        return lit(0)
    first_slice, last_slice = (
        binary_search(unix_micros("arrived_at") + delta, 0, len(bounds))
        for delta in (0, 1)
    )
    return first_slice + pmod(xxhash64(*df.columns), last_slice - first_slice + 1)


def _repartition_slices(sliced_df: DataFrame, num_slices: int) -> DataFrame:
    """Repartition so that each slice has at most one write task per state partition.

    If input files overlap in time, every task would otherwise write a file to every slice, and the file count would
    grow quadratically with the backlog.
    """
    if num_slices == 1:
        return sliced_df
    tasks_per_slice = get_num_state_partitions(sliced_df.sparkSession)
    partition_id = (
        col("slice") * tasks_per_slice + spark_partition_id() % tasks_per_slice
    )
    return sliced_df.repartitionById(
        num_slices * tasks_per_slice, partition_id.cast("int")
    )


def assign_log_offsets(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> SliceStrategy:
    """Build a single slice that continues each partition's contiguous ``log_offset`` sequence by ``order_cols``."""

    def assign_offsets(
        df: DataFrame, markers: ProgressMarkers
    ) -> tuple[DataFrame, ProgressMarkers]:
        partition_key = concat_ws("/", *partition_cols)
        counts = dict(df.groupBy(partition_key).count().take(_MAX_TOPIC_PARTITIONS + 1))
        if len(counts) > _MAX_TOPIC_PARTITIONS:
            raise ValueError(
                f"a log can have at most {_MAX_TOPIC_PARTITIONS} partitions"
            )
        base_offsets = {key: markers.get(key, 0) for key in counts}
        base_offset = map_from_arrays(
            lit(["", *base_offsets]), lit([0, *base_offsets.values()])
        )[partition_key]
        numbered_df = Series.of(
            df, partition_cols, order_cols, most_rows=max(counts.values(), default=0)
        ).numbered("log_offset")
        records = transform(
            numbered_df.withColumn("log_offset", col("log_offset") + base_offset)
        )
        return records.withColumn("slice", lit(0)), {
            key: base_offsets[key] + counts[key] for key in counts
        }

    return assign_offsets
