"""Batch and streaming data source that lists files laid out as ``<folder>/<series_id>/<file_name>``.

Spark's file sources list in a single process, track every file name, and skip empty and hidden files. This source runs
a paginated listing on the executors and includes every file. The streaming offset is a single timestamp: a micro-batch
contains the files that arrived between two offsets, so no per-file state is needed.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator, Mapping
from contextlib import suppress
from importlib import import_module
from importlib.util import find_spec
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tidecast.sources.filesystem import open_store

LISTING_PAGE_SIZE = 10_000
SETTLE_SECONDS = 2.0

_PAGE_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)
_NEVER, _ALWAYS = -(2**63), 2**63 - 1


class FileEntry(NamedTuple):
    """A directory entry with timestamps in nanoseconds.

    For a file that was moved or copied in, ``arrived`` (ctime) is later than ``changed`` (mtime).
    """

    name: str
    is_file: bool
    changed: int = 0
    arrived: int = 0


def _list_local_entries(path: str) -> Iterator[FileEntry]:
    with os.scandir(path) as entries:
        for entry in entries:
            # A temporary file may be renamed while its directory is being listed.
            with suppress(FileNotFoundError):
                stat_result = entry.stat()
                yield FileEntry(
                    entry.name,
                    entry.is_file(),
                    stat_result.st_mtime_ns,
                    stat_result.st_ctime_ns,
                )


def list_s3_entries(client, path: str) -> Iterator[FileEntry]:
    """List the entries directly under an S3 prefix, paginating with a boto3 ``client``."""
    bucket, _, prefix = f"{path}/".partition("/")
    for page in client.get_paginator("list_objects_v2").paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/"
    ):
        for common_prefix in page.get("CommonPrefixes", ()):
            yield FileEntry(common_prefix["Prefix"][len(prefix) : -1], False)
        for obj in page.get("Contents", ()):
            if name := obj["Key"].removeprefix(prefix):
                mtime_ns = round(obj["LastModified"].timestamp() * 1000) * 1_000_000
                yield FileEntry(name, True, mtime_ns, mtime_ns)


class _FileLister:
    """Directory lister that paginates where possible.

    Local and mounted directories are listed incrementally, as is S3 if boto3 is installed. Other file systems return
    a whole directory at once.
    """

    def __init__(self, uri: str):
        self._store, self._root = open_store(uri)
        use_boto3 = self._store.type_name == "s3" and find_spec("boto3")
        self._client = import_module("boto3").client("s3") if use_boto3 else None

    def entries(self, folder: str = "") -> Iterator[FileEntry]:
        path = f"{self._root}/{folder}".rstrip("/")
        if self._store.type_name == "local":
            return _list_local_entries(path)
        if self._client:
            return list_s3_entries(self._client, path)
        file_infos = self._store.get_file_info(fs.FileSelector(path))
        return (
            FileEntry(
                entry.base_name, entry.is_file, entry.mtime_ns or 0, entry.mtime_ns or 0
            )
            for entry in file_infos
        )


class _ShardedListingReader:
    """Base reader that shards the series directories across tasks by series ID."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["uri"]
        self._count = int(options["shards"])
        self._page_files = int(options["page_files"])

    def between(self, start_ns: int, end_ns: int) -> list[InputPartition]:
        return [
            InputPartition((shard, start_ns, end_ns)) for shard in range(self._count)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (shard, start_ns, end_ns), lister = partition.value, _FileLister(self._uri)
        series_folders = (entry.name for entry in lister.entries() if not entry.is_file)
        files = (
            (folder, entry.name, entry.changed // 1_000_000 * 1000)
            for folder in series_folders
            if folder.removeprefix("-").isdecimal()
            and int(folder) % self._count == shard
            for entry in lister.entries(folder)
            if entry.is_file and start_ns <= entry.arrived < end_ns
        )
        for page in batched(files, self._page_files):
            yield pa.record_batch(list(zip(*page)), _PAGE_SCHEMA)


class _ListingBatchReader(_ShardedListingReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.between(_NEVER, _ALWAYS)


class _ListingStreamReader(_ShardedListingReader, DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._settle_seconds = float(options["settle_seconds"])

    def initialOffset(self) -> dict:
        return {"arrived_before": _NEVER}

    def latestOffset(self) -> dict:
        """Capture the current time as the offset, then wait for files with earlier timestamps to become visible."""
        now_ns = time.time_ns()
        time.sleep(self._settle_seconds)
        return {"arrived_before": now_ns}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.between(start["arrived_before"], end["arrived_before"])


class FileListingDataSource(DataSource):
    """Data source that emits one row per file: ``folder``, ``file_name`` and modification time as ``landed_at``."""

    def schema(self) -> str:
        return "folder string, file_name string, landed_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _ListingBatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingStreamReader(self.options)


def register_listing_source(
    spark: SparkSession, uri: str, settle_seconds: float = SETTLE_SECONDS
) -> dict:
    """Register the data source and return the ``load()`` keyword arguments for a batch or streaming reader.

    ``settle_seconds`` must cover the longest upload, plus any lag of the storage clock behind the cluster clock.
    """
    spark.dataSource.register(FileListingDataSource)
    sizing_options = {
        "shards": spark.sparkContext.defaultParallelism,
        "page_files": LISTING_PAGE_SIZE,
    }
    return {
        "format": FileListingDataSource.name(),
        "uri": uri,
        "settle_seconds": settle_seconds,
        **sizing_options,
    }
