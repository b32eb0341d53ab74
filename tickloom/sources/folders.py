"""Helpers for folders on Hadoop-compatible file systems, including the shared folder for intermediate data."""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tickloom.session import is_local


class Folder:
    """A folder of Spark output and small JSON metadata files. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        return self._files.isFile(self._path(self.location))

    def create(self) -> None:
        self._files.mkdirs(self._path(self.location))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(self.location, pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move(self, old_name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder. The target must not exist."""
        source = self._path(self.location, old_name)
        target = self._path(self.location, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.location}")

    def read_note(self, name: str) -> Any:
        stream = self._files.open(self._path(self.location, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Atomically write a JSON metadata file. The file must not already exist."""
        temp_path = self._path(self.location, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(self.location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already written {self.location}/{name}"
            )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        location = spark.conf.get("spark.checkpoint.dir", None)
        if location is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(location or tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
