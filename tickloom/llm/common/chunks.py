"""Apply vectorised Python functions to whole documents in size-bounded chunks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

_ROW_BYTES = 32


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at peak usage, even when idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_bytes(values: pa.Array, target_bytes: int) -> list[pa.Array]:
    """Split a text array into one or more zero-copy slices of about ``target_bytes`` each, preserving order."""
    end_offsets = np.cumsum(
        np.asarray(pc.binary_length(values).fill_null(0), np.int64) + _ROW_BYTES
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(values),
    ]
    return [values[start:stop] for start, stop in itertools.pairwise(bounds)]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each chunk with the row at which the size of ``column`` reaches ``target_bytes``."""
    release_memory()
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = np.append(
            0,
            np.cumsum(
                np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
                + _ROW_BYTES
            ),
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _taken(buffer)
                remaining_bytes = target_bytes
    if buffer:
        yield _taken(buffer)
    release_memory()


def _taken(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the slices and clear the buffer, so the source batches are freed before the chunk is processed."""
    chunk = pa.concat_batches(buffer)
    buffer.clear()
    return chunk


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
    chunk_bytes: int = 2 << 20,
    keep: bool = False,
) -> DataFrame:
    """Append the columns that ``func`` derives from a text or binary column, dropping the input unless ``keep`` is set.

    ``result_ddl`` is the schema of the new columns. They replace existing columns with the same names; all others pass
    through. Invalid UTF-8 in a text column is replaced with the Unicode replacement character.
    """
    result_schema = StructType.fromDDL(result_ddl)
    if dict(df.dtypes).get(column) != "binary":
        df = df.withColumn(column, make_valid_utf8(col(column).cast("string")))
    df = df.drop(*(name for name in result_schema.names if name != column))
    input_column = str(df.columns.index(column))
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    passthrough_fields = [
        field for field in positional_df.schema if keep or field.name != input_column
    ]
    schema = StructType(passthrough_fields + result_schema.fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, input_column, chunk_bytes):
            yield pa.record_batch(
                [
                    *(chunk[field.name] for field in passthrough_fields),
                    *func(chunk[input_column]),
                ],
                schema.names,
            )

    return positional_df.mapInArrow(append_columns, schema).toDF(
        *(df.columns[int(field.name)] for field in passthrough_fields),
        *result_schema.names
    )


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
