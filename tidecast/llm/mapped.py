"""Named arrays that one task writes to shared storage and all tasks then memory-map.

The arrays are never collected to the driver, and workers on the same host share a single copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidecast.session import new_scratch_dir
from tidecast.sources.filesystem import Folder, open_store

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class MappedArrays:
    """Handle to an Arrow file that Spark distributes to every executor, including replacements for lost executors."""

    file_name: str

    def batch(self) -> pa.RecordBatch:
        return pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(self.file_name))
        ).get_batch(0)

    def __call__(self) -> Arrays:
        batch = self.batch()
        return {
            name: column.values.to_numpy()
            for name, column in zip(batch.schema.names, batch.columns)
        }


def _to_single_row_batch(arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _write_attempt_file(data: Arrays | pa.RecordBatch, uri: str) -> str:
    """Write a uniquely named file per task attempt, so partial files are never read, and return its name."""
    (store, folder), file_name = open_store(uri), f"arrays-{uuid.uuid4().hex}.arrow"
    batch = data if isinstance(data, pa.RecordBatch) else _to_single_row_batch(data)
    store.create_dir(folder)
    with store.open_output_stream(f"{folder}/{file_name}") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return file_name


def _distribute_file(
    spark: SparkSession, folder: Folder, file_name: str
) -> MappedArrays:
    spark.sparkContext.addFile(f"{folder.path}/{file_name}")
    return MappedArrays(file_name)


def build_per_group(
    df: DataFrame,
    key_col: str,
    num_partitions: int,
    build_fn: Callable[[pa.Table], Arrays | pa.RecordBatch],
) -> dict[Any, MappedArrays]:
    """Apply ``build_fn`` to each group and return handles to the results, sorted by key. Group size must be bounded."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_dir(spark))
    uri = folder.uri("")

    def write_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "key": group[key_col][:1],
                "file_name": [_write_attempt_file(build_fn(group), uri)],
            }
        )

    schema = f"key {dict(df.dtypes)[key_col]}, file_name string"
    files = (
        df.repartition(num_partitions, key_col)
        .groupBy(key_col)
        .applyInArrow(write_group, schema)
        .collect()
    )
    return {
        key: _distribute_file(spark, folder, file_name)
        for key, file_name in sorted(files)
    }
