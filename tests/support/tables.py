"""Build and read input table rows as Python tuples, with timestamps as Unix microseconds."""

import os
from collections import defaultdict, namedtuple
from collections.abc import Callable, Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.comparing import collect_sorted_rows
from tickloom.functions.clock import epoch_micros, utc
from tickloom.schemas import INPUT_TABLES
from tickloom.sources.streams import FolderSource
from tickloom.sources.tables import table_path

MIDNIGHT_MS = epoch_micros(utc(2025, 3, 9)) // 1000
WINDOW_MS = 30_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_schema(name: str) -> pa.Schema:
    """Return the Arrow schema for an input table name or a DDL schema string."""
    columns = map(str.split, INPUT_TABLES.get(name, name).split(","))
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )


Trade = namedtuple("Trade", arrow_schema("trades").names)
Record = namedtuple("Record", arrow_schema("window_archive").names)


def trade(
    record_id: int,
    symbol: str | None,
    price: float | None,
    trade_ms: int,
    **overrides: object,
) -> Trade:
    """Create a trade that defaults to volume 1 and an arrival time equal to its event time."""
    return Trade(record_id, symbol, price, 1.0, trade_ms, trade_ms * 1000)._replace(
        **overrides
    )


def make_archive_record(
    record_id: int, symbol: str, price: float, bucket_ms: int, **overrides: object
) -> Record:
    """Create an archive record for a single-trade window, stored at the end of the window."""
    measures = (bucket_ms, bucket_ms, price, price, price, 1.0, 1)
    return Record(
        record_id, symbol, bucket_ms, *measures, (bucket_ms + WINDOW_MS) * 1000
    )._replace(**overrides)


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = arrow_schema(name)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read all rows of an input table without using Spark."""
    return collect_sorted_rows(
        pq.read_table(table_path(data_dir, name), columns=arrow_schema(name).names)
    )


def group_rows(rows: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


class StreamInputDir:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(
        self, base_dir: Path, name: str, batch_limit: int | None = None
    ) -> None:
        self.folder, self.name = base_dir / name, name
        self.folder.mkdir()
        self.source = FolderSource(str(self.folder), INPUT_TABLES[name], batch_limit)

    def deliver(self, rows: Iterable[tuple]) -> None:
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index:04d}.parquet"
        pq.write_table(to_arrow_table(self.name, rows), path)
        os.utime(path, (MIDNIGHT_MS // 1000 + file_index,) * 2)
