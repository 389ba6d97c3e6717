"""Detect drift in a model's monthly inputs by comparing its last training months with its test months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidecast.functions.numeric import is_finite, round_to_significant_digits
from tidecast.functions.periods import SplitCalendar
from tidecast.functions.sql import with_columns, literal, over
from tidecast.operators import drift, feature_sets
from tidecast.operators.features import FEATURES, LABEL
from tidecast.operators.importance import RUN_KEY
from tidecast.operators.splits import SPLIT_DATE_COLUMNS
from tidecast.operators.timeseries import to_long
from tidecast.schemas import DATE_COL, SERIES_COL

BASELINE_MONTHS = 6
# Summation order adds floating-point noise to monthly means; this precision removes it but keeps real differences.
COMPARISON_DIGITS = 10
MIN_TEST_R2 = 0.5


def _select_comparison_months(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    reverse_rank_expr = (
        f"row_number() {over([*keys, 'split_name'], f'{DATE_COL} DESC')} AS from_end"
    )
    baseline_condition = f"split_name = 'train' AND from_end <= {BASELINE_MONTHS}"
    return drift.label_baseline_and_current(
        monthly_df.selectExpr("*", reverse_rank_expr),
        baseline_condition,
        "split_name = 'test'",
    )


def _round_finite_values(values_df: DataFrame) -> DataFrame:
    return with_columns(
        values_df.filter(is_finite("value")),
        {"value": round_to_significant_digits("value", COMPARISON_DIGITS)},
    )


def build_monthly_samples(
    monthly_df: DataFrame, columns: Sequence[str], chosen: DataFrame | None = None
) -> DataFrame:
    """Return the finite values from each series' last training months and its test months.

    If ``chosen`` is given, each series is restricted to the ``columns`` listed in its ``features`` array.
    """
    comparison_df = _select_comparison_months(monthly_df, [SERIES_COL])
    id_columns = [SERIES_COL, "is_current"]
    if chosen is None:
        values_df = to_long(comparison_df, id_columns, columns)
    else:
        values_df = feature_sets.unpack_vectors(
            feature_sets.project_vectors(comparison_df, chosen, id_columns, columns),
            id_columns,
        )
    return _round_finite_values(values_df)


def compute_series_drift(
    monthly_df: DataFrame,
    calendar: SplitCalendar,
    columns: Sequence[str] = (*FEATURES, LABEL),
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Run one drift test per series and column."""
    max_sample_sizes = (BASELINE_MONTHS, calendar.test.months)
    return drift.detect_column_drift(
        build_monthly_samples(monthly_df, columns, chosen),
        [SERIES_COL, "feature"],
        max_sample_sizes,
    )


def compute_model_input_drift(
    monthly_df: DataFrame,
    calendar: SplitCalendar,
    feature_sets_df: DataFrame,
    available_features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Run a drift test on the label and on each feature in each series' feature set."""
    available_df = feature_sets.get_available_features(
        feature_sets_df, available_features
    )
    model_inputs_df = with_columns(
        available_df, {"features": f"array_append(features, {literal(label)})"}
    )
    return compute_series_drift(
        monthly_df, calendar, [*available_features, label], model_inputs_df
    )


def compute_run_drift(
    monthly_df: DataFrame, runs_df: DataFrame, max_months: int
) -> DataFrame:
    """Run one drift test per training run and entry in its ``features``, using that run's train/test dates.

    ``max_months`` must be an upper bound on the number of months in any series.
    """
    run_columns = ["run_id", *SPLIT_DATE_COLUMNS]
    vectors_df = feature_sets.project_vectors(
        monthly_df, runs_df, [SERIES_COL, DATE_COL], (*FEATURES, LABEL), run_columns
    )
    in_range_df = vectors_df.filter(f"{DATE_COL} BETWEEN train_start AND test_end")
    split_df = with_columns(
        in_range_df, {"split_name": f"IF({DATE_COL} <= train_end, 'train', 'test')"}
    )
    values_df = feature_sets.unpack_vectors(
        _select_comparison_months(split_df, RUN_KEY), [*RUN_KEY, "is_current"]
    )
    return drift.detect_column_drift(
        _round_finite_values(values_df),
        [*RUN_KEY, "feature"],
        (BASELINE_MONTHS, max_months),
    )


def select_monitored_drift(
    column_drift_df: DataFrame,
    ranked_features_df: DataFrame,
    keys: Sequence[str] = (SERIES_COL,),
) -> DataFrame:
    """Return drift results for the monitored (most important) features, with scores rounded for publishing."""
    monitored_df = column_drift_df.join(
        ranked_features_df.filter("monitored"), [*keys, "feature"]
    )
    return with_columns(monitored_df, {"drift_score": "bround(drift_score, 3)"})


def flag_runs_for_reselection(
    current_runs_df: DataFrame, metrics_df: DataFrame, dataset_drift_df: DataFrame
) -> DataFrame:
    """Flag current runs with a low test R2 or drifted inputs. Null values do not trigger reselection."""
    test_r2_df = metrics_df.filter("split_name = 'test'").selectExpr(
        "run_id", "r2 AS test_r2"
    )
    joined_df = current_runs_df.join(test_r2_df, "run_id", "left").join(
        dataset_drift_df, SERIES_COL, "left"
    )
    reselect_expr = f"coalesce(test_r2 < {literal(MIN_TEST_R2)} OR dataset_drifted, false) AS reselect"
    return joined_df.selectExpr(
        SERIES_COL, "run_id", "test_r2", "dataset_drifted", reselect_expr
    )
