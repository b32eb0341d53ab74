"""Write intermediate tables to the cluster's shared storage so that they survive executor loss."""

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.reuse import shuffle_partitions
from tickloom.sources.folders import new_work_folder

_MAX_BUCKETS = 100_000
_WRITE_CONFIG = {
    # Clean up shuffle files when the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each batch sent to Python is held in several off-heap buffers and again in the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# A row can be several megabytes, so check buffer sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_table(
    df: DataFrame, location: str, bucket_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new directory and read it back. Grouping the result by ``bucket_by`` needs no shuffle."""
    spark = df.sparkSession
    writer = df.write.format("parquet").options(**_PARQUET_OPTIONS)
    with _write_settings(spark):
        if bucket_by is None:
            writer.save(location)
            return spark.read.schema(df.schema).parquet(location)
        table_name = f"tickloom_{uuid.uuid4().hex}"
        writer.bucketBy(
            min(shuffle_partitions(df), _MAX_BUCKETS), bucket_by
        ).saveAsTable(table_name, path=location)
    table = spark.table(table_name)
    # Dropping an external table leaves its files in place, and the DataFrame retains the bucketing metadata.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on. The files remain in this application's shared work directory."""
    return write_table(df, new_work_folder(df.sparkSession, purpose))


class ScratchDir:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, "scratch")
        self._steps = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def location(self) -> str:
        return f"{self._folder}/{next(self._steps)}"

    def store(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.location())


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    """Override session configs to limit a write's disk and memory usage, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONFIG}
    for key, value in _WRITE_CONFIG.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
