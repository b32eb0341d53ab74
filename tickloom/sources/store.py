"""Versioned result tables with atomic commits.

Spark's built-in overwrite deletes before it writes, cannot read the table it replaces, and leaves a partition
unchanged when the new data has no rows for it. Jobs that merge, backfill and resume need stronger guarantees, so each
write goes to a new folder and is then committed by a versioned manifest that lists the table's folders::

    <table>/data/write=<id>/<partition>=<value>/part-....parquet
    <table>/versions/00000002.json

If a job stops before writing the manifest, the table is unchanged. The manifest also stores the job's progress markers
(``marks``), such as the loads it has applied, so data and progress stay consistent. Only one writer at a time is
supported per table.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom.sources.folders import Folder

_MAX_PARTITIONS = 100_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Use standard CSV quoting and preserve whitespace and line breaks in values.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Table:
    """The latest version of a stored table. ``partition_by`` and ``file_format`` apply only to new tables."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = Folder(spark, f"{self.location}/versions")
        manifests = self._versions.find("*.json")
        initial_state = {
            "version": 0,
            "format": file_format,
            "partition_by": list(partition_by),
            "folders": [],
            "marks": {},
        }
        self._state = (
            self._versions.read_note(manifests[-1]) if manifests else initial_state
        )

    @property
    def version(self) -> int:
        """The current version number, or 0 if the table does not exist yet."""
        return self._state["version"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """The progress markers that jobs have committed as of this version."""
        return self._state["marks"]

    @property
    def folders(self) -> list[str]:
        """The data folders of the current version, for use by external tools."""
        return [f"{self.location}/data/{folder}" for folder in self._state["folders"]]

    @property
    def unused_folders(self) -> list[str]:
        """Orphaned folders from earlier versions and aborted writes. The table's owner is responsible for cleanup."""
        current = set(self._state["folders"])
        written = self._written(f"{self._prefix}*")
        return [
            f"{self.location}/data/{folder}"
            for folder in written
            if folder not in current
        ]

    def changed_since(self, version: int, column: str) -> set[str | None]:
        """Return the values of a partition column, as strings, whose files have changed since ``version``."""
        old_folders = (
            self._versions.read_note(f"{version:08d}.json")["folders"]
            if version
            else []
        )
        depth = 1 + self._state["partition_by"].index(column)
        values = {
            folder.split("/")[depth].partition("=")[2]
            for folder in set(old_folders) ^ set(self._state["folders"])
        }
        return {
            None if value == _NULL_PARTITION else unquote(value) for value in values
        }

    def read(self) -> DataFrame:
        """Read a snapshot of this version. Later writes do not affect it."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        schema = StructType.fromJson(self._state["schema"])
        if not self.folders:
            return self.spark.range(0).select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        file_format = self._state["format"]
        reader = self.spark.read.options(
            basePath=f"{self.location}/data", **_FORMAT_OPTIONS[file_format]
        )
        rows = reader.load(self.folders, file_format, schema).select(schema.names)
        # Spark's CSV reader converts empty strings to null.
        return rows.fillna("") if file_format == "csv" else rows

    def replace(self, rows: DataFrame, **marks: Any) -> "Table":
        """Overwrite the entire table with ``rows``."""
        return self._commit(rows, [], marks)

    def append(self, rows: DataFrame, **marks: Any) -> "Table":
        """Append ``rows`` to the table."""
        return self._commit(rows, self._state["folders"], marks)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[Any], **marks: Any
    ) -> "Table":
        """Overwrite the top-level partitions in ``values`` with ``rows``, dropping those that have no new rows."""
        column = self._state["partition_by"][0]
        replaced = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        retained_folders = [
            folder
            for folder in self._state["folders"]
            if folder.split("/")[1] not in replaced
        ]
        return self._commit(rows, retained_folders, marks)

    @property
    def _prefix(self) -> str:
        """The write folder prefix. CSV reports avoid partition-style names, or external readers would merge all runs."""
        return "run-" if self._state["format"] == "csv" else "write="

    def _written(self, write_pattern: str) -> list[str]:
        partition_patterns = (f"{column}=*" for column in self._state["partition_by"])
        return Folder(self.spark, f"{self.location}/data").find(
            "/".join([write_pattern, *partition_patterns])
        )

    def _commit(
        self, rows: DataFrame, retained_folders: list[str], marks: Mapping[str, Any]
    ) -> "Table":
        file_format = self._state["format"]
        partition_by = self._state["partition_by"]
        write_folder = f"{self._prefix}v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.options(**_FORMAT_OPTIONS[file_format])
        writer.save(
            f"{self.location}/data/{write_folder}",
            file_format,
            partitionBy=partition_by or None,
        )
        state = self._state | {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + self._written(write_folder),
            "marks": {**self.marks, **marks},
        }
        if state != self._state:
            state["version"] += 1
            self._versions.write_note(f"{state['version']:08d}.json", state)
            self._state = state
        return self


def get_partition_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect the sorted distinct values of a partition column. The result is small: one value per partition."""
    distinct_rows = (
        rows.select(column).distinct().orderBy(column).take(_MAX_PARTITIONS + 1)
    )
    if len(distinct_rows) > _MAX_PARTITIONS:
        raise ValueError(
            f"{column} has more than {_MAX_PARTITIONS} values, too many to lay a table out by"
        )
    return [row[0] for row in distinct_rows]
