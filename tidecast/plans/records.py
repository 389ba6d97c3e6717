"""Persist job outputs: run logs, gauges, feature sets and per-series findings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tidecast.functions.sql import (
    with_columns,
    null_safe_join,
    literal,
    create_local_df,
)
from tidecast.operators import evaluation, feature_sets, importance, run_records
from tidecast.operators.timeseries import get_latest_rows
from tidecast.schemas import SERIES_COL
from tidecast.session import run_concurrently, materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import TableSpec, Warehouse

logger = logging.getLogger(__name__)

# The last digit of a run ID, following the date. Stored IDs depend on these values, so never reassign them.
JOB_IDS = {
    "train": 1,
    "tune": 2,
    "fit": 3,
    "train_each": 4,
    "refit_each": 5,
    "crown": 6,
}
RUN_DATE = f"to_date(string(run_id div {catalog.RUNS_PER_PARTITION}), 'yyyyMMdd')"


@dataclass(frozen=True)
class JobRun:
    """A run of one job for one as-of date. The run ID is derived from both, so a retry overwrites earlier attempts."""

    warehouse: Warehouse
    job: str
    as_of: date

    @property
    def run_id(self) -> int:
        return (
            int(f"{self.as_of:%Y%m%d}") * catalog.RUNS_PER_PARTITION + JOB_IDS[self.job]
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add ``run_id``, plus a null ``series_id`` if the column is missing (results pooled across all series)."""
        default_cols = {} if SERIES_COL in df.columns else {SERIES_COL: "bigint(NULL)"}
        return with_columns(df, {"run_id": f"{self.run_id}L"} | default_cols)

    def entries(self, values: Mapping[str, str | date | float]) -> DataFrame:
        """Convert Python values to run log rows."""
        text_exprs = {
            name: literal(value)
            for name, value in values.items()
            if isinstance(value, str | date)
        }
        numeric_exprs = {
            name: literal(value)
            for name, value in values.items()
            if name not in text_exprs
        }
        return run_records.build_log_entries(
            self.stamp(self.warehouse.spark.range(1, numPartitions=1)),
            text_exprs,
            numeric_exprs,
        )

    def store(self, outputs: Mapping[TableSpec, DataFrame]) -> None:
        """Write each output to its table, replacing any existing rows for this run."""
        spark = self.warehouse.spark
        run_id_df = create_local_df(spark, {"run_id": "bigint"}, [(self.run_id,)])
        writes = [
            partial(self.warehouse[spec].replace_groups, run_id_df, self.stamp(df))
            for spec, df in outputs.items()
        ]
        run_concurrently(spark, writes)

    def read(self, spec: TableSpec) -> DataFrame:
        partition = str(self.run_id // catalog.RUNS_PER_PARTITION)
        return self.warehouse[spec].read([partition]).filter(f"run_id = {self.run_id}")


def write_findings(
    warehouse: Warehouse, job: str, as_of: date, findings_df: DataFrame
) -> None:
    """Overwrite a job's findings for ``as_of`` with rows of ``series_id``, ``reason`` and optionally ``detail``."""
    table = warehouse[catalog.FINDINGS]
    partition = f"{as_of}_{job}"
    table.replace_partitions(
        [partition],
        with_columns(findings_df, {"job": literal(job), "run_date": literal(as_of)}),
    )
    if partition in table.partitions():
        logger.warning(
            "%s has findings about some series; see %s/%s",
            job,
            warehouse.path,
            table.spec.name,
        )


def log_runs(
    warehouse: Warehouse, runs_df: DataFrame, predictions_df: DataFrame
) -> None:
    """Add ``training_runs`` rows to the run log, and store their feature importances and test predictions."""
    run_keys_df = runs_df.select(*importance.RUN_KEY)
    metrics_df = evaluation.compute_split_metrics(predictions_df).join(
        run_keys_df, "run_id"
    )
    outputs = {
        catalog.RUN_LOG: run_records.build_setting_entries(runs_df).unionByName(
            run_records.build_metric_entries(metrics_df)
        ),
        catalog.RUN_FEATURES: importance.average_run_importances(runs_df),
        catalog.TEST_PREDICTIONS: predictions_df.filter("split_name = 'test'")
        .distinct()
        .join(run_keys_df, "run_id"),
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse[spec].insert_new, df) for spec, df in outputs.items()],
    )


def publish_gauges(
    warehouse: Warehouse, publications_df: DataFrame, gauges_df: DataFrame
) -> None:
    """Idempotently write the gauges of each publication (a run, series and ``published_at``) to the metric history.

    The latest publication for a series replaces all its current gauges. A backdated one leaves them unchanged.
    """
    run_key = importance.RUN_KEY
    publications_table = warehouse[catalog.PUBLICATIONS]
    publications_df = materialize(
        publications_df.select(*publications_table.spec.columns)
    )
    gauges_df = materialize(null_safe_join(gauges_df, publications_df, run_key))
    latest_df = get_latest_rows(
        publications_table.read().unionByName(publications_df),
        order=["published_at", "run_id"],
    )
    current_publications_df = null_safe_join(
        publications_df, latest_df, run_key, "semi"
    )
    current_gauges_df = null_safe_join(
        gauges_df, current_publications_df, run_key, "semi"
    )
    writes = [
        partial(
            warehouse[catalog.MODEL_GAUGES].replace_groups,
            current_publications_df.select(SERIES_COL),
            current_gauges_df,
        ),
        partial(
            warehouse[catalog.METRIC_HISTORY].replace_groups,
            publications_df.select(*run_key),
            gauges_df,
        ),
        partial(publications_table.upsert, publications_df),
    ]
    run_concurrently(warehouse.spark, writes)


def save_feature_sets(
    warehouse: Warehouse, selected_df: DataFrame, target: str, as_of: date
) -> None:
    """Upsert each series' selected ``feature`` rows as its feature set version for ``as_of``."""
    versions_df = feature_sets.collect_feature_sets(selected_df, [SERIES_COL], target)
    warehouse[catalog.FEATURE_SETS].upsert(
        with_columns(
            versions_df, {"version_date": literal(as_of), "run_id": "bigint(NULL)"}
        )
    )


def load_current_feature_sets(
    inputs: InputReader, warehouse: Warehouse, as_of: date = date.max
) -> DataFrame:
    """Load each series' latest feature set on or before ``as_of``, from the input files and the warehouse."""
    versions_df = warehouse[catalog.FEATURE_SETS].read()
    if inputs.has("feature_sets"):
        file_versions_df = feature_sets.parse_version_dates(inputs.read("feature_sets"))
        file_only_df = null_safe_join(
            file_versions_df, versions_df, catalog.FEATURE_SETS.keys, "anti"
        )
        versions_df = versions_df.unionByName(file_only_df, allowMissingColumns=True)
    return feature_sets.get_latest_versions(versions_df, as_of)
