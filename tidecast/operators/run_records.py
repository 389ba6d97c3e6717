"""Build run log entries and monitoring gauges for training runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidecast.functions.numeric import is_finite
from tidecast.functions.sql import literal
from tidecast.operators.evaluation import METRICS
from tidecast.operators.importance import RUN_KEY
from tidecast.operators.splits import SPLIT_DATE_COLUMNS, build_run_calendars

DRIFT_GAUGE = "ml_feature_drift_score"
MODEL_GAUGES = {"ml_model_r2": "r2", "ml_model_smape": "smape", "ml_model_rmse": "rmse"}


def _stack_entries(df: DataFrame, entry_exprs: list[str]) -> DataFrame:
    stack_expr = f"stack({len(entry_exprs)}, {', '.join(entry_exprs)}) AS (entry_name, text_value, number_value)"
    return df.selectExpr(*RUN_KEY, stack_expr).filter(
        f"text_value IS NOT NULL OR {is_finite('number_value')}"
    )


def build_log_entries(
    runs_df: DataFrame, text_exprs: Mapping[str, str], numeric_exprs: Mapping[str, str]
) -> DataFrame:
    """Build one log row per run and named SQL expression, dropping null and non-finite values."""
    text_entries = [
        f"{literal(name)}, string({expr}), double(NULL)"
        for name, expr in text_exprs.items()
    ]
    numeric_entries = [
        f"{literal(name)}, string(NULL), double({expr})"
        for name, expr in numeric_exprs.items()
    ]
    return _stack_entries(runs_df, text_entries + numeric_entries)


def build_metric_entries(metrics_df: DataFrame) -> DataFrame:
    """Unpivot metrics per run and split into log rows such as ``train_rmse`` and ``test_sample_size``."""
    source_columns = {name: name for name in METRICS} | {"sample_size": "n_rows"}
    entry_exprs = [
        f"concat(split_name, '_{name}'), string(NULL), double({column})"
        for name, column in source_columns.items()
    ]
    return _stack_entries(metrics_df, entry_exprs)


def build_setting_entries(runs_df: DataFrame) -> DataFrame:
    """Build log rows for the split dates, settings, duration and forecast of each ``training_runs`` row."""
    text_exprs = {
        "validation_method": "validation_method",
        "prediction_month": "prediction_month",
        "model_list": "array_join(model_list, ',')",
    }
    numeric_exprs = {
        "n_splits": "n_splits",
        "bagging_n": "bagging_n",
        "bagging_fraction": "bagging_fraction",
        "predicted_next_month_change": "predicted_change",
        "training_time": "round((unix_micros(ended_at) - unix_micros(started_at)) * 0.000001, 2)",
    }
    split_dates_df = build_log_entries(
        build_run_calendars(runs_df), {name: name for name in SPLIT_DATE_COLUMNS}, {}
    )
    return build_log_entries(runs_df, text_exprs, numeric_exprs).unionByName(
        split_dates_df
    )


def model_gauges(metrics_df: DataFrame, monitored_drift_df: DataFrame) -> DataFrame:
    """Build gauges from each run's test metrics and the drift scores of its monitored features.

    Alert rules evaluate ``watched_value``. For drift this is a distance, because a p-value decreases as drift grows.
    """
    stack_args = ", ".join(
        f"{literal(gauge)}, {column}" for gauge, column in MODEL_GAUGES.items()
    )
    test_gauges_df = metrics_df.filter("split_name = 'test'").selectExpr(
        *RUN_KEY,
        "string(NULL) AS feature_name",
        f"stack({len(MODEL_GAUGES)}, {stack_args}) AS (metric, metric_value)",
    )
    drift_gauges_df = monitored_drift_df.selectExpr(
        *RUN_KEY,
        "feature AS feature_name",
        f"{literal(DRIFT_GAUGE)} AS metric",
        "drift_score AS metric_value",
        "IF(test_name IN ('ks', 'wasserstein', 'jensen_shannon'), statistic, NULL) AS watched_value",
    )
    return (
        test_gauges_df.selectExpr("*", "metric_value AS watched_value")
        .unionByName(drift_gauges_df)
        .filter("metric_value IS NOT NULL")
    )
