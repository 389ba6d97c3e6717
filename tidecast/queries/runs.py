"""Queries on the logs of earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import correlation, evaluation, feature_sets, importance, splits
from tidecast.operators.timeseries import nullify_non_finite
from tidecast.plans import records
from tidecast.queries.monthly import monthly_base_features, target_correlation
from tidecast.schemas import DAY_KEY, PRICE_MEASURES, SERIES_COL
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).read("training_runs")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).read("run_predictions")


def _read_prices_between(
    spark: SparkSession, data_dir: str, start: str, end: str
) -> DataFrame:
    prices_df = nullify_non_finite(
        InputReader(spark, data_dir).read("price_history", with_month=True)
    )
    run_prices_df = splits.join_daily_to_ranges(
        splits.build_run_calendars(_read_runs(spark, data_dir)), prices_df, start, end
    )
    return run_prices_df.select("run_id", *DAY_KEY, *PRICE_MEASURES)


def split_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's train, test, scan and refresh dates, and whether its settings are valid."""
    return splits.build_run_calendars(_read_runs(spark, data_dir)).drop(SERIES_COL)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the price history coverage of each valid run's warm-up, train, test and label slices."""
    calendars_df = splits.build_run_calendars(_read_runs(spark, data_dir))
    return splits.profile_slices(
        calendars_df, InputReader(spark, data_dir).read("price_history")
    )


def lookback_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices that each valid run needs for its lags, splits and last label."""
    return _read_prices_between(spark, data_dir, "scan_start", "scan_end")


def refresh_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices reloaded by the refresh before each run."""
    return _read_prices_between(spark, data_dir, "refresh_start", "refresh_end")


def ensemble_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's feature importances across its ensemble members."""
    return importance.average_run_importances(_read_runs(spark, data_dir)).drop(
        SERIES_COL
    )


def top_k_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 20 most important features for selection and its top 5 for drift monitoring."""
    return importance.select_top_features(_read_runs(spark, data_dir)).drop(
        SERIES_COL, "n_members"
    )


def feature_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's features that pass both the importance cutoff and the per-series correlation threshold."""
    selected_df = importance.select_top_features(_read_runs(spark, data_dir)).filter(
        "selected"
    )
    intersection_df = selected_df.join(
        correlation.correlated(target_correlation(spark, data_dir)),
        [SERIES_COL, "feature"],
    )
    return intersection_df.select(
        "run_id", "feature", SERIES_COL, "importance", "abs_corr"
    )


def feature_set_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the selections of completed runs into the date-versioned feature set table, and read it back."""
    inputs = InputReader(spark, data_dir)
    feature_sets_table = Warehouse.scratch(spark)[catalog.FEATURE_SETS]
    feature_sets_table.append(
        feature_sets.parse_version_dates(inputs.read("feature_sets"))
    )
    feature_sets_table.upsert(
        feature_sets.get_daily_run_versions(inputs.read("training_runs"))
    )
    return feature_sets_table.read()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, R-squared and SMAPE for each run's train and test predictions."""
    return evaluation.compute_split_metrics(_read_predictions(spark, data_dir))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root mean squared error, pivoted into train and test columns."""
    return evaluation.pivot_metric_by_split(regression_metrics(spark, data_dir), "rmse")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's R-squared, pivoted into train and test columns."""
    return evaluation.pivot_metric_by_split(regression_metrics(spark, data_dir), "r2")


def metric_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's symmetric mean absolute percentage error, pivoted into train and test columns."""
    return evaluation.pivot_metric_by_split(
        regression_metrics(spark, data_dir), "smape"
    )


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tuning trial's mean RMSE across folds."""
    return evaluation.score_trials(_read_predictions(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best trial with its model family and hyperparameters."""
    return evaluation.select_best_trials(
        cv_score(spark, data_dir), _read_runs(spark, data_dir)
    )


def run_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every run's intervals, settings, sizes, metrics and forecast in the run log, and read it back."""
    warehouse = Warehouse.scratch(spark)
    records.log_runs(
        warehouse, _read_runs(spark, data_dir), _read_predictions(spark, data_dir)
    )
    return (
        warehouse[catalog.RUN_LOG]
        .read()
        .select("run_id", "entry_name", SERIES_COL, "text_value", "number_value")
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged forecast to the actual change."""
    return evaluation.join_forecasts_to_actuals(
        _read_runs(spark, data_dir), monthly_base_features(spark, data_dir)
    )
