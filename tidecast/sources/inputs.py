"""Batch and streaming readers that apply each input's declared schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql import literal, require_columns
from tidecast.schemas import FILE_KEY, INPUT_SCHEMAS, MONTH_COL, POLL_KEY, to_ddl
from tidecast.session import materialize, repartition_if_few_splits
from tidecast.sources.files import (
    Materializer,
    read_documents,
    require_columns_in_every_file,
    stream_documents,
)
from tidecast.sources.filesystem import Folder
from tidecast.sources.listing import SETTLE_SECONDS

FILE_FORMATS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
}
# These inputs overwrite stored values, even with nulls, so every file must be checked for missing columns.
DOWNLOADED_TABLES = ("price_bars", "indicator_quotes")


class InputReader:
    """Reader for a directory of input tables.

    Each table is a file or directory named ``<name>.parquet`` or ``<name>.csv``. Snapshots may instead be raw collector
    output, one JSON document per file, in ``snapshot_files/<series_id>/``. ``freeze`` materializes the listing of
    those files. The default uses a checkpoint, which stays on disk until Spark garbage-collects it.
    """

    def __init__(
        self, spark: SparkSession, path: str, freeze: Materializer = materialize
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._freeze = freeze

    def has(self, name: str) -> bool:
        return any(
            self._folder.has(f"{name}.{file_format}") for file_format in FILE_FORMATS
        )

    def read(self, name: str, with_month: bool = False) -> DataFrame:
        """Read a table, raising on missing columns instead of letting Spark fill them with nulls.

        ``with_month`` keeps the ``month`` column if the table is partitioned into ``month=yyyy-MM`` directories.
        """
        file_format = self._format_of(name)
        if file_format is None:
            return read_documents(
                self.spark, self._folder.uri(name), freeze=self._freeze
            )
        path = f"{self._folder.path}/{name}.{file_format}"
        num_entries = self._folder.count(f"{name}.{file_format}")
        reader = self.spark.read.format(file_format).options(
            **FILE_FORMATS[file_format]
        )
        if num_entries > 0:
            require_columns(reader.load(path), INPUT_SCHEMAS[name], path)
        if num_entries > 1 and name in DOWNLOADED_TABLES and file_format == "parquet":
            require_columns_in_every_file(self.spark, path, INPUT_SCHEMAS[name])
        df = reader.schema(to_ddl(INPUT_SCHEMAS[name])).load(path)
        return df.select(
            *INPUT_SCHEMAS[name],
            *([MONTH_COL] if with_month and (MONTH_COL, "string") in df.dtypes else []),
        )

    def snapshot_files(self, since: datetime | None = None) -> DataFrame:
        """Read snapshot files, optionally filtered to ``landed_at >= since``, partitioned for parallel parsing."""
        if self._format_of("snapshot_files") is None:
            return read_documents(
                self.spark, self._folder.uri("snapshot_files"), since, self._freeze
            )
        files_df = self.read("snapshot_files")
        return repartition_if_few_splits(
            files_df.filter(f"landed_at >= {literal(since)}") if since else files_df,
            FILE_KEY,
        )

    def api_responses(self) -> DataFrame:
        """Read the collector's API responses, partitioned for parallel payload parsing."""
        return repartition_if_few_splits(self.read("api_responses"), POLL_KEY)

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        settle_seconds: float = SETTLE_SECONDS,
    ) -> DataFrame:
        """Stream a table as files are added to it, oldest first.

        Raw snapshot documents are split into micro-batches by time only; see ``listing`` for ``settle_seconds``.
        """
        file_format = self._format_of(name)
        if file_format is None:
            return stream_documents(self.spark, self._folder.uri(name), settle_seconds)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        glob_pattern = f"{self._folder.path}/{{{name}.{file_format}}}"
        return (
            reader.format(file_format)
            .options(**FILE_FORMATS[file_format])
            .schema(to_ddl(INPUT_SCHEMAS[name]))
            .load(glob_pattern)
        )

    def _format_of(self, name: str) -> str | None:
        """Return the table's file format, or ``None`` for a directory of raw snapshot documents."""
        for file_format in FILE_FORMATS:
            if self._folder.has(f"{name}.{file_format}"):
                return file_format
        if name == "snapshot_files" and self._folder.has(name):
            return None
        raise FileNotFoundError(f"there is no table {name} in {self._folder.path}")
