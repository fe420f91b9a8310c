"""Paths on any Hadoop-compatible file system (HDFS, object stores, local disks)."""

from __future__ import annotations

import json
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, used for listings and small metadata files, never table data."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        if self._parent is not None:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def sibling(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rpartition('/')[0]}/{name}", self)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def rename(self, target: Location) -> None:
        """Rename the file or directory to `target`, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not rename {self} to {target}")

    def read_record(self) -> dict:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, record: dict) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_file = self.sibling(f".draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(record, sort_keys=True).encode())
        finally:
            stream.close()
        temp_file.rename(self)
