"""Keyed upserts on plain Parquet.

Spark has no ``MERGE`` for plain files, and overwriting a partition in place loses rows if the job fails midway.
Each write therefore goes to a new directory and then commits a small manifest listing the directories of each
partition. Incomplete writes are never visible, only affected partitions are rewritten, and nothing is deleted.
If two jobs write to a table concurrently, the second to commit fails and can be retried.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.numeric import finite_or_null
from tidecast.functions.sql import with_columns, null_safe_join, quoted, require_columns
from tidecast.schemas import Schema, to_ddl
from tidecast.session import MAX_BROADCAST_KEYS, materialize, new_scratch_dir
from tidecast.sources.buckets import reading_buckets, write_bucketed
from tidecast.sources.filesystem import Folder

# Partitions that exceed this many appends are compacted so that streams do not accumulate small files.
MAX_APPENDS = 32

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    },
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema, keys and storage layout of a warehouse table.

    ``partition`` is a SQL expression that must give the same value for rows with the same key; a large warehouse uses
    ``fine_partition`` instead. ``derived`` columns are recomputed on every write. With ``finite_only``, NaN and
    infinities are stored as null. A ``bucketed`` table is bucketed by its keys if the warehouse enables bucketing.
    """

    name: str
    columns: Schema
    keys: Sequence[str]
    partition: str = "'all'"
    fine_partition: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    finite_only: bool = False
    file_format: str = "parquet"
    bucketed: bool = False


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version: its partition expression and the data directories of each partition."""

    number: int
    partitioned_by: str
    folders: dict[str, list[str]]
    buckets: int = 0

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        selected_partitions = (
            self.folders
            if partitions is None
            else self.folders.keys() & set(partitions)
        )
        return [
            folder
            for partition in sorted(selected_partitions)
            for folder in self.folders[partition]
        ]


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


class Table:
    """A versioned warehouse table. All key-based writes are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial_version: TableVersion,
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._unwritten = initial_version

    def version(self) -> TableVersion:
        """Return the current version.

        Version numbers are consecutive, so an exponential search finds the latest without listing the full history.
        """

        def is_missing(version_number: int) -> bool:
            return not self._folder.has(_version_file_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            TableVersion(
                **json.loads(self._folder.read_text(_version_file_path(latest)))
            )
            if latest
            else self._unwritten
        )

    def partitions(self, start: str = "", end: str | None = None) -> list[str]:
        """Return sorted partition names, optionally within an inclusive range. The bounds are times such as
        ``2025-01`` or ``2025-01-31 09``, and may be coarser or finer than the partition granularity.
        """
        names = sorted(self.version().folders)
        return [
            name
            for name in names
            if start[: len(name)] <= name and (end is None or name[: len(end)] <= end)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The result grows with the time range, not the row count."""
        return [
            name
            for (name,) in df.selectExpr(f"string({self.version().partitioned_by})")
            .distinct()
            .collect()
        ]

    def is_empty(self) -> bool:
        return not self.version().folders

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the table, or only ``partitions`` without listing the rest. Later writes do not affect the result."""
        paths = [
            f"{self._folder.path}/{folder}"
            for folder in (version or self.version()).folders_of(partitions)
        ]
        if not paths:
            return self._conform(self.spark.range(0)).filter("false")
        reader = self.spark.read.format(self.spec.file_format).options(
            **_FORMAT_OPTIONS[self.spec.file_format]
        )
        return reader.schema(to_ddl(self.spec.columns)).load(paths)

    def joinable(
        self, partitions: Collection[str], version: TableVersion
    ) -> AbstractContextManager[DataFrame]:
        """Like ``read``, but return a context manager within which Spark can use the table's bucketing."""
        if not version.buckets:
            return nullcontext(self.read(partitions, version))
        layout = self.spec.columns, self.spec.keys, version.buckets
        return reading_buckets(
            self.spark, self._folder, version.folders_of(partitions), *layout
        )

    def arrange(self, df: DataFrame, version: TableVersion) -> DataFrame:
        """Repartition ``df`` to co-locate rows that are written to the same files."""
        if version.buckets:
            return df.repartition(version.buckets, *self.spec.keys)
        # Rebalancing coalesces small partitions into few files, but needs adaptive execution to split large ones.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            return df
        return (
            df.selectExpr("*", f"{version.partitioned_by} AS part")
            .hint("rebalance", "part")
            .drop("part")
        )

    def append(self, df: DataFrame, base_version: TableVersion | None = None) -> None:
        """Append rows whose keys are known to be new."""
        new_version = self.replace_partitions((), df, base_version)
        partitions_to_compact = [
            name
            for name, folders in new_version.folders.items()
            if len(folders) > MAX_APPENDS
        ]
        if partitions_to_compact:
            self.rewrite(partitions_to_compact, lambda existing_df: existing_df)

    def insert_new(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Insert rows whose keys do not exist yet. A small batch's keys are broadcast to avoid shuffling the table.

        Pass the target ``partitions``, if known, to avoid an extra scan of ``df``.
        """
        base_version = self.version()
        if base_version.folders:
            if partitions is None:
                df = materialize(df)
                partitions = self.partitions_of(df)
            keys = self.spec.keys
            existing_df = self.read(partitions, base_version)
            if df.count() <= MAX_BROADCAST_KEYS:
                existing_df = null_safe_join(
                    existing_df, df.select(*keys).hint("broadcast"), keys, "semi"
                )
            # Force a sort-merge join: keys compress so well that Spark would underestimate a large table and broadcast it.
            df = null_safe_join(df, existing_df.hint("merge"), keys, "anti")
        self.append(df, base_version)

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Insert new keys and update existing ones with the values in ``batch_df``, including nulls.

        Keys must be unique within the batch. Columns missing from the batch keep their existing values. Returns the
        batch, materialized if the merge required it.
        """
        keys = self.spec.keys
        base_version = self.version()
        require_columns(batch_df, keys, f"the batch for {self.spec.name}")
        if not base_version.folders:
            self.append(batch_df, base_version)
            return batch_df
        batch_df = materialize(batch_df)
        missing_cols = [
            name
            for name in self.spec.columns
            if name not in (*batch_df.columns, *self.spec.derived)
        ]

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            updates_df = (
                null_safe_join(
                    batch_df, existing_df.select(*keys, *missing_cols), keys, "left"
                )
                if missing_cols
                else batch_df
            )
            return null_safe_join(existing_df, batch_df, keys, "anti").unionByName(
                updates_df, allowMissingColumns=True
            )

        self.rewrite(self.partitions_of(batch_df), merge_batch)
        return batch_df

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching ``groups_df``, which holds a subset of the key columns, with the rows of ``df``.

        Groups with no replacement rows are deleted. The columns of ``groups_df`` must determine the partition.
        """

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            return null_safe_join(
                existing_df, groups_df, groups_df.columns, "anti"
            ).unionByName(df, allowMissingColumns=True)

        self.rewrite(
            [] if self.is_empty() else self.partitions_of(groups_df), replace_rows
        )

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows."""
        base_version = self.version()
        self.replace_partitions(
            partitions, transform(self.read(partitions, base_version)), base_version
        )

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        base_version: TableVersion | None = None,
        arranged: bool = False,
    ) -> TableVersion:
        """Atomically drop ``partitions`` and append ``df``. Set ``arranged`` if ``arrange`` was already applied.

        Raises ``FileExistsError`` if another job has committed since ``base_version``, the version ``df`` is based on.
        """
        current_version = base_version or self.version()
        output_dir = f"data/{uuid.uuid4().hex}"
        conformed_df = (
            self._conform(df)
            if arranged
            else self.arrange(self._conform(df), current_version)
        )
        output_df = conformed_df.selectExpr(
            "*", f"string({current_version.partitioned_by}) AS part"
        )
        writer = output_df.write.partitionBy("part").format(self.spec.file_format)
        if current_version.buckets:
            write_bucketed(
                self.spark,
                writer,
                self._folder.uri(output_dir),
                self.spec.keys,
                current_version.buckets,
            )
        else:
            writer.options(**_FORMAT_OPTIONS[self.spec.file_format]).save(
                f"{self._folder.path}/{output_dir}"
            )

        folders = {
            name: list(paths)
            for name, paths in current_version.folders.items()
            if name not in partitions
        }
        for child in self._folder.children(output_dir):
            if child.startswith("part="):
                folders.setdefault(unquote(child.removeprefix("part=")), []).append(
                    f"{output_dir}/{child}"
                )
        if folders == current_version.folders:
            return current_version
        new_version = TableVersion(
            current_version.number + 1,
            current_version.partitioned_by,
            folders,
            current_version.buckets,
        )
        self._folder.publish_text(
            _version_file_path(new_version.number), json.dumps(asdict(new_version))
        )
        return new_version

    def retired_folders(self) -> list[str]:
        """Return directories not referenced by the current version.

        A retention job may delete them, but only while no writer is running.
        """
        active_dirs = {
            folder for folders in self.version().folders.values() for folder in folders
        }
        unreferenced_dirs = []
        for output_dir in (f"data/{name}" for name in self._folder.children("data")):
            partition_dirs = {
                f"{output_dir}/{name}"
                for name in self._folder.children(output_dir)
                if name.startswith("part=")
            }
            unreferenced_dirs += (
                sorted(partition_dirs - active_dirs)
                if partition_dirs & active_dirs
                else [output_dir]
            )
        return [f"{self._folder.path}/{folder}" for folder in unreferenced_dirs]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, filling missing columns with null."""
        input_cols = set(df.columns)

        def build_cast_expr(name: str, data_type: str) -> str:
            expr = (
                f"CAST({quoted(name) if name in input_cols else 'NULL'} AS {data_type})"
            )
            return f"{finite_or_null(expr) if self.spec.finite_only and data_type == 'double' else expr} AS {quoted(name)}"

        typed_df = df.selectExpr(
            *(
                build_cast_expr(name, data_type)
                for name, data_type in self.spec.columns.items()
            )
        )
        return (
            with_columns(typed_df, self.spec.derived) if self.spec.derived else typed_df
        )


class Warehouse:
    """Root directory for tables, models and streaming checkpoints.

    With ``fine_partitions``, new tables are partitioned by day instead of month, or by hour instead of day. This is
    worthwhile once a day of data fills whole files, as updates then rewrite far less. If set to a date, it applies
    from that date's month onward, and older history stays in large files. With ``buckets``, the daily tables are
    bucketed into that many files per partition, so merges do not shuffle their existing rows. Each table keeps the
    layout it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fine_partitions: bool | date = False,
        buckets: int = 0,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fine_partitions = fine_partitions
        self.buckets = buckets

    @classmethod
    def scratch(
        cls, spark: SparkSession, fine_partitions: bool | date = False, buckets: int = 0
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark), fine_partitions, buckets)

    def __getitem__(self, spec: TableSpec) -> Table:
        fine_partitions = self.fine_partitions
        partition_expr = spec.partition
        if spec.fine_partition and isinstance(fine_partitions, date):
            partition_expr = f"IF({partition_expr} < '{fine_partitions:%Y-%m}', string({partition_expr}), string({spec.fine_partition}))"
        elif spec.fine_partition and fine_partitions:
            partition_expr = spec.fine_partition
        initial_version = TableVersion(
            0, partition_expr, {}, self.buckets if spec.bucketed else 0
        )
        return Table(self.spark, f"{self.path}/{spec.name}", spec, initial_version)
