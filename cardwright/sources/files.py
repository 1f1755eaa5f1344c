"""Helpers for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cardwright.session import new_scratch_dir


class Folder:
    """A local, HDFS or object-store directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a temporary directory under the shared directory and delete it on exit."""
        temp_dir = cls(spark, new_scratch_dir(spark, prefix))
        temp_dir._fs.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_match(self, glob: str) -> bool:
        return bool(self._fs.globStatus(self._child(glob)))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        entries = self._fs.listStatus(self._path) if self._fs.exists(self._path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size of all files in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._child(name))

    def hand_over(self, name: str, destination: Folder) -> None:
        """Move an entry to another directory on the same file system."""
        destination._fs.mkdirs(destination._path)
        if not self._fs.rename(self._child(name), destination._child(name)):
            raise OSError(
                f"Could not move {name} from {self.uri} to {destination.uri}."
            )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
