"""Native Spark bucketing for Parquet directories.

Spark tracks bucketing only in its catalog, so a directory is registered as an external table for the duration of a
write or join. Dropping the table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidecast.functions.sql import column_list, literal
from tidecast.schemas import Schema, to_ddl
from tidecast.sources.filesystem import Folder


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tidecast_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    uri: str,
    keys: Sequence[str],
    count: int,
) -> None:
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(count, *keys).sortBy(*keys).option(
            "path", unquote(uri)
        ).saveAsTable(table_name)


@contextmanager
def reading_buckets(
    spark: SparkSession,
    root: Folder,
    folders: Sequence[str],
    columns: Schema,
    keys: Sequence[str],
    count: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame over the bucketed ``folders`` that needs no shuffle when joined on ``keys``.

    The DataFrame is only valid inside the ``with`` block.
    """

    def build_location_clause(folder: str) -> str:
        return f"LOCATION {literal(unquote(root.uri(folder)))}"

    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(columns)}, part int) USING parquet PARTITIONED BY (part)
            CLUSTERED BY ({column_list(keys)}) INTO {count} BUCKETS {build_location_clause("unused")}"""
        )
        if folders:
            partition_clauses = (
                f"PARTITION (part = {index}) {build_location_clause(folder)}"
                for index, folder in enumerate(folders)
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
        yield spark.table(table_name).drop("part")
