"""Queries for data drift detection and model monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.market import classify_sentiment
from tidecast.functions.sql import literal, aggregate_by
from tidecast.operators import (
    drift,
    evaluation,
    features,
    importance,
    model_drift,
    publications,
    run_records,
    sketches,
    snapshots,
)
from tidecast.operators.splits import build_run_calendars
from tidecast.operators.timeseries import nullify_non_finite, to_long
from tidecast.plans import records
from tidecast.queries.defaults import CALENDAR, DRIFT_BASELINE, INTRADAY_SPLIT
from tidecast.queries.monthly import (
    read_daily_inputs,
    get_latest_feature_sets,
    training_table,
)
from tidecast.queries.runs import regression_metrics
from tidecast.schemas import (
    DATE_COL,
    MARKET_MEASURES,
    PRICE_MEASURES,
    SERIES_COL,
    SNAPSHOT_MEASURES,
)
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def _label_daily_samples(daily_df: DataFrame) -> DataFrame:
    return drift.label_baseline_and_current(
        daily_df, DRIFT_BASELINE.covers(), CALENDAR.test.covers()
    )


def _load_market_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_daily_samples(
        nullify_non_finite(InputReader(spark, data_dir).read("market_metrics"))
    )


def _load_readings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return snapshots.flatten(
        InputReader(spark, data_dir).snapshot_files(), [DATE_COL, *columns]
    )


def _load_intraday_samples(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return _load_readings(spark, data_dir, columns).selectExpr(
        "*", f"{DATE_COL} >= {literal(INTRADAY_SPLIT)} AS is_current"
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact Kolmogorov-Smirnov test on each series' daily market measures."""
    samples_df = to_long(
        _load_market_samples(spark, data_dir),
        [SERIES_COL, "is_current"],
        MARKET_MEASURES,
    )
    return drift.run_ks_test(samples_df, [SERIES_COL, "feature"], bounded=True)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test for drift in each series' distribution of daily sentiment classes."""
    sentiment_df = _load_market_samples(spark, data_dir).selectExpr(
        "*", f"{classify_sentiment(missing_label=None)} AS value"
    )
    return drift.chi_square(sentiment_df, [SERIES_COL])


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test for drift in each series' proportion of days with a positive funding rate."""
    return drift.run_proportion_z_test(
        _load_market_samples(spark, data_dir).selectExpr(
            "*", "funding_rate > 0 AS value"
        ),
        [SERIES_COL],
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Wasserstein distance between each series' baseline and current intraday readings."""
    samples_df = to_long(
        _load_intraday_samples(spark, data_dir, SNAPSHOT_MEASURES),
        [SERIES_COL, "is_current"],
        SNAPSHOT_MEASURES,
    )
    return drift.wasserstein(samples_df, [SERIES_COL, "feature"])


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between each series' baseline and current reported sentiment classes."""
    sentiment_df = _load_intraday_samples(
        spark, data_dir, ["fear_greed_cls"]
    ).withColumnRenamed("fear_greed_cls", "value")
    return drift.jensen_shannon(sentiment_df, [SERIES_COL])


def pooled_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each daily model input, pooled across all series, selecting a suitable test per column."""
    prices_df, macro_df = read_daily_inputs(spark, data_dir)
    filled_df = features.build_filled_daily(
        prices_df.filter(f"{DATE_COL} <= {literal(CALENDAR.test.end)}"), macro_df
    )
    samples_df = to_long(
        _label_daily_samples(filled_df), ["is_current"], features.DAILY_MEASURES
    )
    return drift.detect_column_drift(samples_df, ["feature"]).drop(
        "statistic", "p_value"
    )


def approx_drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift distances for the daily price measures across all series, without a sort."""
    prices_df = _label_daily_samples(
        nullify_non_finite(InputReader(spark, data_dir).read("price_history"))
    )
    return sketches.estimate_drift_distances(
        to_long(prices_df, ["is_current"], PRICE_MEASURES)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each intraday measure per day across all series: counts, min/max, distinct values and quartiles."""
    return sketches.profile_columns(
        _load_readings(spark, data_dir, SNAPSHOT_MEASURES),
        [DATE_COL],
        SNAPSHOT_MEASURES,
    )


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' monthly columns for drift between the last six training months and the test months."""
    return model_drift.compute_series_drift(
        training_table(spark, data_dir), CALENDAR
    ).drop("drift_score")


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each series for which at least half of the model's columns have drifted."""
    feature_sets_df = get_latest_feature_sets(
        InputReader(spark, data_dir).read("feature_sets")
    )
    return drift.detect_dataset_drift(
        model_drift.compute_model_input_drift(
            training_table(spark, data_dir), CALENDAR, feature_sets_df
        ),
        [SERIES_COL],
    )


def _compute_monitored_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = InputReader(spark, data_dir).read("training_runs")
    current_runs_df = runs_df.join(evaluation.current_runs(runs_df), "run_id", "semi")
    top_features_df = materialize(
        importance.select_top_features(current_runs_df).filter("monitored")
    )
    series_features_df = aggregate_by(
        top_features_df, [SERIES_COL], {"features": "collect_list(feature)"}
    )
    column_drift = model_drift.compute_series_drift(
        training_table(spark, data_dir), CALENDAR, chosen=series_features_df
    )
    return model_drift.select_monitored_drift(column_drift, top_features_df)


def top_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift scores for the five most important features of each series' current model."""
    monitored_df = _compute_monitored_drift(spark, data_dir)
    return monitored_df.select(
        SERIES_COL, "feature", "run_id", "importance_rank", "drift_score", "statistic"
    )


def drift_of_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for each run's top five features, between that run's last training months and test months."""
    runs_df = InputReader(spark, data_dir).read("training_runs")
    top_features_df = importance.select_top_features(runs_df).filter("monitored")
    run_features_df = build_run_calendars(runs_df).join(
        aggregate_by(
            top_features_df, ["run_id"], {"features": "collect_list(feature)"}
        ),
        "run_id",
    )
    return model_drift.compute_run_drift(
        training_table(spark, data_dir), run_features_df, CALENDAR.train_and_test.months
    )


def build_warehouse_with_published_runs(
    spark: SparkSession, data_dir: str, column_drift: DataFrame
) -> Warehouse:
    """Create a scratch warehouse and publish each finished run's test metrics and ``column_drift`` rows to it."""
    warehouse = Warehouse.scratch(spark)
    publications_df = publications.from_finished_runs(
        InputReader(spark, data_dir).read("training_runs")
    )
    metrics_df = regression_metrics(spark, data_dir).join(publications_df, "run_id")
    records.publish_gauges(
        warehouse, publications_df, run_records.model_gauges(metrics_df, column_drift)
    )
    return warehouse


def metric_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each series' gauges with its current run's test metrics and drift scores, and read them back."""
    return build_warehouse_with_published_runs(
        spark, data_dir, _compute_monitored_drift(spark, data_dir)
    )[catalog.MODEL_GAUGES].read()


def reselection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series that need feature selection rerun because of poor model fit or input drift."""
    current_runs_df = evaluation.current_runs(
        InputReader(spark, data_dir).read("training_runs")
    )
    return model_drift.flag_runs_for_reselection(
        current_runs_df,
        regression_metrics(spark, data_dir),
        dataset_drift(spark, data_dir),
    )
