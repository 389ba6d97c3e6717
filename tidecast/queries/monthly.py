"""Queries on the monthly feature table: splits, folds, scaling, correlations and saved feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.periods import SplitCalendar
from tidecast.operators import (
    correlation,
    feature_sets,
    features,
    scaling,
    splits,
    timeseries,
)
from tidecast.operators.features import FEATURES, LABEL
from tidecast.operators.model_drift import BASELINE_MONTHS
from tidecast.plans import records
from tidecast.queries.defaults import AS_OF, CALENDAR
from tidecast.schemas import DAY_KEY, SERIES_COL
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def read_daily_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputReader(spark, data_dir)
    return inputs.read("price_history"), inputs.read("macro_metrics")


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(spark, data_dir).filter("split_name = 'train'")


def high_low_range(
    spark: SparkSession, data_dir: str, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Compute each month's mean high minus mean low for spot and futures."""
    monthly_means_df = features.compute_monthly_means(
        *read_daily_inputs(spark, data_dir), calendar.scan
    )
    return features.add_ranges(monthly_means_df).drop(*features.DAILY_MEASURES)


def monthly_base_features(
    spark: SparkSession, data_dir: str, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Compute monthly means, premium, ranges and their percent changes, including incomplete months."""
    return features.build_monthly_base(
        *read_daily_inputs(spark, data_dir), calendar.scan
    )


def monthly_feature_table(
    spark: SparkSession, data_dir: str, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Return the 34 monthly measures with their 6- and 12-month lags, dropping months with missing values."""
    return features.build_monthly_features(
        *read_daily_inputs(spark, data_dir), calendar.scan
    )


def training_table(
    spark: SparkSession, data_dir: str, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Return the train and test months with 99 features, labelled with the next row's change in spot close."""
    return features.build_training_rows(
        monthly_feature_table(spark, data_dir, calendar), calendar
    )


def lead_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in spot close for each month and for the following month."""
    changes_df = monthly_base_features(spark, data_dir).select(
        *DAY_KEY, features.TARGET
    )
    return timeseries.lead_target(changes_df, features.TARGET, keep_current=True)


def train_test_split(
    spark: SparkSession, data_dir: str, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Return the daily prices in the train and test ranges, tagged with their split name."""
    return features.assign_splits(
        timeseries.nullify_non_finite(
            InputReader(spark, data_dir).read("price_history")
        ),
        calendar,
    )


def tail_rows(
    spark: SparkSession, data_dir: str, months: int = BASELINE_MONTHS
) -> DataFrame:
    """Return each series' most recent training months, used as the baseline for drift detection."""
    return timeseries.tail_rows(_load_train_rows(spark, data_dir), months)


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Split each series' training months into expanding-window folds with one validation month each."""
    return splits.build_expanding_folds(_load_train_rows(spark, data_dir), folds)


def contiguous_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Split each series' training months into contiguous cross-validation folds."""
    return splits.build_contiguous_folds(_load_train_rows(spark, data_dir), folds)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store scalers on each series' training months, then read them back to standardise every feature."""
    long_df = timeseries.to_long(
        materialize(training_table(spark, data_dir)), [*DAY_KEY, "split_name"], FEATURES
    )
    scalers_table = Warehouse.scratch(spark)[catalog.SCALERS]
    scalers_table.upsert(
        scaling.fit_scaler(long_df.filter("split_name = 'train'"), [SERIES_COL])
    )
    scaled_df = scaling.apply_scaler(long_df, scalers_table.read(), [SERIES_COL])
    return scaled_df.select(*DAY_KEY, "feature", "split_name", "scaled_value")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation with next month's change for each series and feature."""
    long_df = timeseries.to_long(
        training_table(spark, data_dir), [SERIES_COL, LABEL], FEATURES
    )
    return correlation.label_correlation(long_df, LABEL, [SERIES_COL])


def correlation_select(
    spark: SparkSession,
    data_dir: str,
    threshold: float = correlation.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Select the columns whose pooled correlation with the label passes ``threshold``, including the label itself."""
    long_df = timeseries.to_long(
        training_table(spark, data_dir), [LABEL], [*FEATURES, LABEL]
    )
    return correlation.correlated(
        correlation.label_correlation(long_df, LABEL), threshold
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between monthly measures across all series, using pairwise-complete observations."""
    return correlation.pairwise_correlation(
        monthly_base_features(spark, data_dir), features.BASE_MEASURES
    )


def get_latest_feature_sets(files_df: DataFrame) -> DataFrame:
    return feature_sets.get_latest_versions(feature_sets.parse_version_dates(files_df))


def latest_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest saved feature set, and report series whose directory has no valid file."""
    files_df = InputReader(spark, data_dir).read("feature_sets")
    findings_df = feature_sets.find_series_without_version(files_df).selectExpr(
        SERIES_COL, "'no_feature_set' AS reason"
    )
    records.write_findings(
        Warehouse.scratch(spark), "latest_feature_set", AS_OF, findings_df
    )
    return get_latest_feature_sets(files_df)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series onto its latest feature set in long format, and report unknown feature names."""
    feature_sets_df = get_latest_feature_sets(
        InputReader(spark, data_dir).read("feature_sets")
    )
    findings_df = feature_sets.find_missing_features(feature_sets_df).selectExpr(
        SERIES_COL, "'unknown_feature' AS reason", "feature AS detail"
    )
    records.write_findings(
        Warehouse.scratch(spark), "feature_projection", AS_OF, findings_df
    )
    passthrough_cols = [*DAY_KEY, "split_name", LABEL]
    vectors_df = feature_sets.project_vectors(
        training_table(spark, data_dir),
        feature_sets.get_available_features(feature_sets_df),
        passthrough_cols,
    )
    long_df = feature_sets.unpack_vectors(vectors_df, passthrough_cols)
    return long_df.selectExpr(
        *DAY_KEY, "feature", "value AS feature_value", "split_name", LABEL
    )
