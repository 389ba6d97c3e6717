"""Lightweight metadata operations on any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path, for executor tasks that have no Hadoop client."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Folder:
    """A directory on local disk, HDFS or an object store. All ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified, percent-encoded URI of an entry, which resolves identically on every node."""
        return self._system.makeQualified(self._resolve(name)).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subdirectory, or 1 for a file."""
        return len(self._system.listStatus(self._resolve(name)))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(name))
        )

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read(name).decode()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. The target must not already exist."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())
