"""Ordered per-key computations that stay parallel under data skew.

``Window.partitionBy("symbol")`` sends the whole history of the busiest symbol through one task. Here a long series
is split into segments that are processed in parallel, and only per-segment summaries are combined sequentially.

* :func:`with_previous` is for rows on a time grid, where a fixed time span bounds the size of a segment.
* :class:`Series` is for rows of any density, and samples its segment boundaries from the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tickloom.functions.clock import floor_to_multiple
from tickloom.functions.columns import ColumnOrName, as_column, evaluate_once
from tickloom.operators.reuse import materialize, shuffle_partitions

SEGMENT_ROWS = "spark.tickloom.segmentRows"
_DEFAULT_SEGMENT_ROWS = 1 << 16

# Splitting costs a second pass, so a series that would fill under half a shuffle partition is not split. These segment
# counts clamp that threshold: a series is never split below the first, and always split at or above the second.
_CUT_FROM = (4, 32)
# Maximum number of segment boundaries to broadcast, across all series. Above this, a shuffle join is used.
_MOST_CUTS = 1 << 18

_SEGMENT = "_segment"


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_span: int | Column,
    **values: str
) -> DataFrame:
    """Add columns from the key's previous row, regardless of gaps, specified as ``new_name="column"``.

    ``order_col`` must be unique within a key. The lag is computed within blocks of ``block_span``; only the first and
    last row of each block go through a per-key window. Both branches reuse the same shuffle.
    """
    block_window = Window.partitionBy(
        floor_to_multiple(order_col, block_span), *keys
    ).orderBy(order_col)
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    value_struct = struct(*(col(column).alias(name) for name, column in values.items()))
    with_neighbors = rows.withColumns(
        {
            "_before": lag(value_struct).over(block_window),
            "_after": lead(order_col).over(block_window),
        }
    )
    is_block_start = col("_before").isNull()
    non_start_rows = with_neighbors.where(~is_block_start).select(
        *rows.columns, "_before.*"
    )
    start_rows = (
        with_neighbors.where(is_block_start | col("_after").isNull())
        .withColumn("_across", lag(value_struct).over(key_window))
        .where(is_block_start)
        .select(*rows.columns, "_across.*")
    )
    return non_start_rows.unionByName(start_rows)


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function decomposed into four steps so that it can be computed per segment."""

    value: ColumnOrName
    over_rows: Callable[[ColumnOrName, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    over_summaries: Callable[[ColumnOrName, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_aggregate(
    aggregate: Callable[[ColumnOrName], Column], frame_end: int
) -> Callable[[ColumnOrName, WindowSpec], Column]:
    return lambda column, window: aggregate(column).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _prefer_local(carried: Column, local: Column) -> Column:
    return coalesce(local, carried)


def running_sum(value: ColumnOrName) -> SegmentedWindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""

    def add(carried: Column, local: Column) -> Column:
        return coalesce(carried + local, local)

    return SegmentedWindowFunction(
        value,
        _cumulative_aggregate(F.sum, 0),
        lambda _: F.sum(value),
        _cumulative_aggregate(F.sum, -1),
        add,
    )


def running_count() -> SegmentedWindowFunction:
    """Compute the 1-based row number within each series."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> SegmentedWindowFunction:
    """Compute the cumulative maximum, including the current row."""
    return SegmentedWindowFunction(
        value,
        _cumulative_aggregate(F.max, 0),
        lambda _: F.max(value),
        _cumulative_aggregate(F.max, -1),
        greatest,
    )


def series_sum(value: ColumnOrName) -> SegmentedWindowFunction:
    """Compute the sum over the row's entire series."""
    unbounded_sum = _cumulative_aggregate(F.sum, Window.unboundedFollowing)
    return SegmentedWindowFunction(
        value, unbounded_sum, lambda _: F.sum(value), unbounded_sum, coalesce
    )


def previous(value: ColumnOrName) -> SegmentedWindowFunction:
    """Lag a non-null value by one row. Wrap nullable values in a struct."""

    def lag_over(column: ColumnOrName, window: WindowSpec) -> Column:
        return lag(column).over(window)

    return SegmentedWindowFunction(
        value,
        lag_over,
        lambda sort_key: max_by(value, sort_key),
        lag_over,
        _prefer_local,
    )


def latest(value: ColumnOrName) -> SegmentedWindowFunction:
    """Find the last non-null value before the current row."""

    def summarize(sort_key: Column) -> Column:
        return max_by(value, when(as_column(value).isNotNull(), sort_key))

    last_non_null = _cumulative_aggregate(partial(last, ignorenulls=True), -1)
    return SegmentedWindowFunction(
        value, last_non_null, summarize, last_non_null, _prefer_local
    )


class Recurrence(Protocol):
    """A computation in which each row depends on the previous row's state. The initial state is ``None``."""

    def run(self, rows: pd.DataFrame, state: np.ndarray | None) -> pd.DataFrame:
        """Compute the output for one segment, starting from the given state."""

    def summarize(self, rows: pd.DataFrame) -> np.ndarray:
        """Summarize the segment's state transition, independently of its initial state."""

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        """Return the state after applying a segment's summary."""


@dataclass(frozen=True)
class Series:
    """Rows ordered within keys, with each long series split into segments of similar size."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _most_cuts: int = 0
    _few_cuts: bool = True

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        most_rows: int | None = None,
    ) -> "Series":
        """Split long series into segments. The key and order columns must be non-null and together identify a row.

        About one row in ``spark.tickloom.segmentRows`` is sampled by hash as a segment boundary, so boundaries
        follow the density of the data, whether the skew is in a symbol, a minute or a millisecond. Pass
        ``most_rows``, an upper bound on series length, to skip sampling when no series is long enough to split.
        """
        segment_size = int(
            rows.sparkSession.conf.get(SEGMENT_ROWS, str(_DEFAULT_SEGMENT_ROWS))
        )
        unsegmented = cls(rows, tuple(keys), tuple(order))
        if most_rows is not None and most_rows < _CUT_FROM[0] * segment_size:
            return unsegmented
        starts = materialize(
            rows.select(*keys, *order)
            .where(_hash_sample_predicate(segment_size, keys, order))
            .hint("rebalance")
        )
        boundary_counts = starts.groupBy(*keys).count()
        total_boundaries, max_boundaries = (
            boundary_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        split_threshold = int(
            np.clip(total_boundaries / shuffle_partitions(rows) / 2, *_CUT_FROM)
        )
        if max_boundaries < split_threshold:
            return unsegmented
        if total_boundaries <= _MOST_CUTS:
            boundaries = _aggregate_boundaries(starts, keys, order).where(
                size("_cuts") >= split_threshold
            )
            segmented = _count_preceding_boundaries(
                rows.join(broadcast(boundaries), list(keys), "left"),
                rows.columns,
                order,
                max_boundaries,
            )
        else:
            hot_key_starts = starts.join(
                boundary_counts.where(col("count") >= split_threshold),
                list(keys),
                "left_semi",
            )
            segmented = _assign_segments_two_level(
                rows, keys, order, materialize(hot_key_starts), segment_size
            )
        return replace(
            unsegmented,
            _rows=segmented,
            _most_cuts=max_boundaries,
            _few_cuts=total_boundaries <= _MOST_CUTS,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SEGMENT)

    @property
    def is_cut(self) -> bool:
        return self._most_cuts > 0

    @property
    def short_rows(self) -> DataFrame:
        """The rows of the series that fit in a single task."""
        return (
            self._rows.where(col(_SEGMENT).isNull()).drop(_SEGMENT)
            if self.is_cut
            else self._rows
        )

    @property
    def long_rows(self) -> DataFrame:
        """The rows of the series that were split into segments."""
        return self._segments.drop(_SEGMENT) if self.is_cut else self._rows.limit(0)

    @property
    def _segments(self) -> DataFrame:
        return self._rows.where(col(_SEGMENT).isNotNull())

    @property
    def _unit(self) -> list[str]:
        return [*self.keys, _SEGMENT] if self.is_cut else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._unit).orderBy(*self.order)

    def fold(self, **window_funcs: SegmentedWindowFunction) -> "Series":
        """Add a column for each window function, with the same result as over the unsegmented series."""
        return replace(self, _rows=self._folded(self._rows, window_funcs))

    def numbered(self, name: str) -> DataFrame:
        """Add a 0-based row number per series, and order the rows by it within and across partitions.

        Files written from the result are therefore in order without a global sort.
        """
        partitioned = (
            self._rows.repartitionById(self._most_cuts + 1, _SEGMENT)
            if self.is_cut
            else self._rows
        )
        indexed = self._folded(partitioned, {name: running_count()}).withColumn(
            name, col(name) - 1
        )
        return indexed.sortWithinPartitions(*self._unit, *self.order).drop(_SEGMENT)

    def _folded(
        self, rows: DataFrame, window_funcs: Mapping[str, SegmentedWindowFunction]
    ) -> DataFrame:
        """Evaluate the window functions per segment, then merge in the other segments' partial aggregates."""
        rows = rows.withColumns(
            {
                name: func.over_rows(func.value, self._window)
                for name, func in window_funcs.items()
            }
        )
        if not self.is_cut:
            return rows
        sort_key = struct(*self.order)
        summaries = self._segments.groupBy(self._unit).agg(
            *(
                func.summarize(sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        types = {name: rows.schema[name].dataType for name in window_funcs}
        carry_columns = (
            func.over_summaries(name, summary_window).cast(types[name]).alias(name)
            for name, func in window_funcs.items()
        )
        carry_df = summaries.select(
            *self._unit, struct(*carry_columns).alias("_carried")
        )
        merged_columns = {
            name: func.merge(col("_carried")[name], col(name)).cast(types[name])
            for name, func in window_funcs.items()
        }
        carry_df = broadcast(carry_df) if self._few_cuts else carry_df
        return (
            rows.join(carry_df, self._unit, "left")
            .withColumns(merged_columns)
            .drop("_carried")
        )

    def trailing(
        self, lookback: int, add_columns: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> "Series":
        """Apply ``add_columns`` to add window columns that read at most ``lookback`` preceding rows.

        Each segment is padded with the last ``lookback`` rows of each of the ``lookback`` preceding segments. This
        overlap is always sufficient because a segment contains at least its boundary row.
        """
        if not self.is_cut:
            return replace(self, _rows=add_columns(self._rows, self._window))
        descending_window = Window.partitionBy(*self._unit).orderBy(
            *map(desc, self.order)
        )
        overlap_rows = (
            self._segments.withColumn("_from_end", row_number().over(descending_window))
            .where(col("_from_end") <= lookback)
            .withColumn(
                _SEGMENT, explode(sequence(col(_SEGMENT) + 1, col(_SEGMENT) + lookback))
            )
        )
        padded = add_columns(
            self._rows.unionByName(overlap_rows, allowMissingColumns=True), self._window
        )
        return replace(
            self, _rows=padded.where(col("_from_end").isNull()).drop("_from_end")
        )

    def recur(self, recurrence: Recurrence, schema: str) -> DataFrame:
        """Evaluate a recurrence: summarize the segments, derive their initial states, then run them in parallel."""
        order, group_keys = list(self.order), self._unit
        if not self.is_cut:
            return self._rows.groupBy(group_keys).applyInPandas(
                lambda rows: recurrence.run(rows.sort_values(order), None), schema
            )

        def summarize_segment(rows: pd.DataFrame) -> pd.DataFrame:
            return (
                rows[group_keys]
                .head(1)
                .assign(numbers=[recurrence.summarize(rows.sort_values(order))])
            )

        def propagate_state(summaries: pd.DataFrame) -> pd.DataFrame:
            summaries = summaries.sort_values(_SEGMENT)
            states = [None]
            for summary in summaries["numbers"].iloc[:-1]:
                states.append(recurrence.advance(states[-1], summary))
            return summaries.assign(numbers=pd.Series(states, summaries.index, object))

        def run_segment(
            rows: pd.DataFrame, initial_state: pd.DataFrame
        ) -> pd.DataFrame:
            return recurrence.run(
                rows.sort_values(order),
                initial_state["numbers"].iloc[0] if len(initial_state) else None,
            )

        state_schema = StructType(
            [
                *self._rows.select(group_keys).schema,
                StructField("numbers", ArrayType(DoubleType())),
            ]
        )
        summaries = self._segments.groupBy(group_keys).applyInPandas(
            summarize_segment, state_schema
        )
        initial_states = summaries.groupBy(*self.keys).applyInPandas(
            propagate_state, state_schema
        )
        return (
            self._rows.groupBy(group_keys)
            .cogroup(initial_states.groupBy(group_keys))
            .applyInPandas(run_segment, schema)
        )


def _hash_sample_predicate(
    sample_interval: int, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return xxhash64(*keys, *order) < -(2**63) + (2**64 - 1) // sample_interval


def _aggregate_boundaries(
    starts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return starts.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )


def _count_preceding_boundaries(
    with_boundaries: DataFrame,
    output_columns: Sequence[str],
    order: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Count the boundaries in ``_cuts`` at or before each row by binary search. The count is null if ``_cuts`` is."""
    segmented = with_boundaries.withColumn(_SEGMENT, when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col(_SEGMENT) + (1 << bit)
        boundary_reached = get("_cuts", candidate - 1) <= struct(*order)
        segmented = segmented.withColumn(
            _SEGMENT, when(boundary_reached, candidate).otherwise(col(_SEGMENT))
        )
    return segmented.select(
        *output_columns, evaluate_once(col(_SEGMENT)).alias(_SEGMENT)
    )


def _assign_segments_two_level(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    starts: DataFrame,
    sample_interval: int,
) -> DataFrame:
    """Assign rows to coarse ranges using a broadcast sample of boundaries, then join each range to its boundaries."""
    coarse_starts = starts
    while coarse_starts.count() > _MOST_CUTS:
        sample_interval *= 2
        coarse_starts = starts.where(
            _hash_sample_predicate(sample_interval, keys, order)
        )

    def assign_ranges(df: DataFrame) -> DataFrame:
        with_boundaries = df.join(
            broadcast(_aggregate_boundaries(coarse_starts, keys, order)),
            list(keys),
            "left",
        )
        with_range_id = _count_preceding_boundaries(
            with_boundaries, df.columns, order, _MOST_CUTS
        ).withColumnRenamed(_SEGMENT, "_coarse")
        return with_range_id.withColumn("_stretch", coalesce("_coarse", lit(0)))

    range_keys = [*keys, "_stretch"]
    boundary_count = size("_cuts")
    segment_offset = (
        F.sum(boundary_count).over(Window.partitionBy(*keys).orderBy("_stretch"))
        - boundary_count
    )
    fine_boundaries = materialize(
        _aggregate_boundaries(assign_ranges(starts), range_keys, order).withColumn(
            "_before", segment_offset.cast("int")
        )
    )
    max_boundaries = fine_boundaries.agg(F.max(boundary_count)).first()[0]
    output_columns = [*rows.columns, "_coarse", "_before"]
    segmented = _count_preceding_boundaries(
        assign_ranges(rows).join(fine_boundaries, range_keys, "left"),
        output_columns,
        order,
        max_boundaries,
    )
    # Only the first range of a series can have no boundaries, and its coarse index (0) is then the correct segment ID.
    return segmented.select(
        *rows.columns,
        coalesce(col("_before") + col(_SEGMENT), "_coarse").alias(_SEGMENT)
    )
