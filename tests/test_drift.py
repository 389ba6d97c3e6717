from itertools import combinations

import numpy as np
import pytest

from tests import drift_by_hand as by_hand
from tests.support import (
    parse_date,
    create_df,
    run_duckdb_statement,
    collect_sorted_rows,
)
from tidecast.functions import significance
from tidecast.functions.numeric import round_to_significant_digits
from tidecast.operators import drift, sketches
from tidecast.queries import drift as queries
from tidecast.schemas import SNAPSHOT_MEASURES


def close(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-12)


def create_samples_df(spark, groups):
    rows = [
        (name, bool(is_current), float(value))
        for name, samples in groups.items()
        for is_current, sample in enumerate(samples)
        for value in sample
    ]
    rows.append(("all_null", True, None))
    return create_df(
        spark, "feature string, is_current boolean, value double", rows
    ).repartition(5)


def get_daily_sample_pairs(table, keys):
    """Yield (key, baseline values, current values) for each group that has data in both periods."""
    unpivoted = table.melt(["series_id", "trade_date"], var_name="feature").dropna()
    unpivoted = unpivoted[
        unpivoted.trade_date.between(parse_date("2024-04-01"), parse_date("2025-01-31"))
    ]
    for key, group in unpivoted.groupby(keys):
        is_current = group.trade_date >= parse_date("2024-10-01")
        if is_current.any() and not is_current.all():
            yield key, group.value[~is_current].tolist(), group.value[
                is_current
            ].tolist()


def assert_rows_close(actual, expected):
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            close(value) if isinstance(value, float) else value
            for value in expected_row
        )


def test_ks_p_values_match_exhaustive_enumeration():
    scaled_statistics = [
        24 * by_hand.ks_statistic(sample, list(set(range(10)) - set(sample)))
        for sample in combinations(range(10), 6)
    ]
    thresholds = np.arange(25)
    expected = [
        np.mean(np.rint(scaled_statistics) >= threshold) for threshold in thresholds
    ]
    assert significance.ks_p_values(
        np.full(25, 6), np.full(25, 4), thresholds
    ) == close(expected)
    assert expected[20] == 10 / 210


def test_ks_p_values_stay_precise_in_the_far_tail():
    cases = np.array(
        [
            (120, 119, 14000),
            (120, 119, 1500),
            (3, 900, 2000),
            (1, 1, 1),
            (700, 800, 60000),
        ]
    )
    assert significance.ks_p_values(*cases.T) == pytest.approx(
        [by_hand.ks_share(*case) for case in cases.tolist()], rel=1e-9, abs=0
    )


def test_p_value_equal_to_significance_level_is_not_drift(spark):
    groups = {"at": (range(39), [99]), "below": (range(40), [99])}
    result_df = drift.run_ks_test(create_samples_df(spark, groups), ["feature"])
    assert collect_sorted_rows(result_df, "feature", "p_value", "drifted") == [
        ("at", close(2 / 40), False),
        ("below", close(2 / 41), True),
    ]


@pytest.mark.parametrize("test", [(6, 1_000_001, 3_120_003), (2500, 2400, 240_000)])
def test_ks_p_values_are_exact_for_large_samples(test):
    assert significance.ks_p_values(*np.array([test]).T) == close(
        [by_hand.ks_share(*test)]
    )


def test_rounding_to_significant_digits_removes_only_floating_point_noise(spark):
    values = [
        0.1 + 0.2,
        9.99999999999,
        -123456789.049,
        1.23456789049e17,
        1.234567891e-9,
        0.0,
        5e-324,
    ]
    rounded_df = create_df(spark, "x double", zip(values)).selectExpr(
        round_to_significant_digits("x", 10)
    )
    assert collect_sorted_rows(rounded_df) == sorted(
        (float(f"{value:.10g}"),) for value in values
    )


@pytest.mark.parametrize("largest", [None, (3000, 3000)])
def test_column_drift_selects_statistical_test_per_group(
    spark, configure, monkeypatch, largest
):
    monkeypatch.setattr("tidecast.operators.running.BLOCK_ROWS", 64)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(1)
    groups = {
        "chi": ([1, 1, 2, 2, 3, 4], [1, 1, 1, 3]),
        "chi_new_class": ([1, 2], [3]),
        "constant": ([5, 5], [5]),
        "far_constant": ([1e15] * 1001, 1e15 + np.arange(9)),
        "few_values": (rng.integers(0, 5, 1001), rng.integers(0, 3, 400)),
        "ks_with_ties": (rng.integers(0, 9, 1000), rng.integers(2, 9, 30)),
        "many_values": (rng.normal(size=2500), rng.normal(0.3, size=700)),
        "signed_zeros": ([0.0, 1, 1], [-0.0, 0.0]),
    }
    result_df = drift.detect_column_drift(
        create_samples_df(spark, groups | {"one_sided": ([1, 2], [])}),
        ["feature"],
        largest,
    )
    expected = [
        (name, *by_hand.run_auto_selected_test(*map(list, samples)))
        for name, samples in groups.items()
    ]
    assert_rows_close(
        collect_sorted_rows(
            result_df, "feature", "test_name", "statistic", "p_value", "drifted"
        ),
        expected,
    )
    assert len({row[1] for row in expected}) == 5


def test_dataset_drift_is_flagged_when_exactly_half_of_columns_drift(spark):
    column_drift_df = create_df(
        spark,
        "k int, drifted boolean",
        [(1, True), (1, False), (2, True), (2, False), (2, False)],
    )
    assert collect_sorted_rows(
        drift.detect_dataset_drift(column_drift_df, ["k"]), "k", "dataset_drifted"
    ) == [(1, True), (2, False)]


def test_market_drift_queries_match_reference(spark, data_dir):
    sample_pairs = list(
        get_daily_sample_pairs(
            run_duckdb_statement(data_dir, "numeric_sanitize"), ["series_id", "feature"]
        )
    )
    columns = ("n_baseline", "n_current", "statistic", "p_value")

    def build_expected_rows(stat_test, feature, encode):
        encoded_pairs = [
            (key[0], encode(a).tolist(), encode(b).tolist())
            for key, a, b in sample_pairs
            if key[1] == feature
        ]
        return [
            (series_id, len(a), len(b), *stat_test(a, b))
            for series_id, a, b in encoded_pairs
        ]

    assert_rows_close(
        collect_sorted_rows(
            queries.drift_ks(spark, data_dir), "series_id", "feature", *columns
        ),
        [(*key, len(a), len(b), *by_hand.ks(a, b)) for key, a, b in sample_pairs],
    )
    assert_rows_close(
        collect_sorted_rows(
            queries.drift_chi_square(spark, data_dir), "series_id", *columns
        ),
        build_expected_rows(
            by_hand.chi_square,
            "fear_greed_value",
            lambda values: np.digitize(values, [25, 45, 55, 75]),
        ),
    )
    assert_rows_close(
        collect_sorted_rows(
            queries.drift_proportion_z(spark, data_dir), "series_id", *columns
        ),
        build_expected_rows(
            by_hand.z, "funding_rate", lambda values: np.array(values) > 0
        ),
    )


@pytest.fixture(scope="module")
def column_drift(data_dir):
    drift_results = {}
    for key, group in (
        run_duckdb_statement(data_dir, "training_values")
        .sort_values("trade_date")
        .groupby(["series_id", "feature"])
    ):
        samples = (
            group.value[group.split_name == "train"].tail(6),
            group.value[group.split_name == "test"],
        )
        baseline, current = (
            [float(f"{value:.10g}") for value in sample if np.isfinite(value)]
            for sample in samples
        )
        if baseline and current:
            drift_results[key] = by_hand.run_auto_selected_test(baseline, current)
    return drift_results


def test_drift_by_column_matches_reference(spark, data_dir, column_drift):
    columns = ("series_id", "feature", "test_name", "statistic", "p_value", "drifted")
    assert_rows_close(
        collect_sorted_rows(queries.drift_by_column(spark, data_dir), *columns),
        [(*key, *row) for key, row in column_drift.items()],
    )


def test_dataset_drift_and_reselection_are_consistent_with_column_drift(
    spark, data_dir, column_drift
):
    drift_by_series = {}
    for feature_set in run_duckdb_statement(
        data_dir, "latest_feature_set"
    ).itertuples():
        names = {
            "spot_close_change_next",
            *([] if feature_set.x_cols is None else feature_set.x_cols),
        }
        drift_flags = [
            column_drift[feature_set.series_id, name][3]
            for name in names
            if (feature_set.series_id, name) in column_drift
        ]
        if drift_flags:
            drift_by_series[feature_set.series_id] = (
                len(drift_flags),
                sum(drift_flags),
                sum(drift_flags) / len(drift_flags),
                2 * sum(drift_flags) >= len(drift_flags),
            )
    assert_rows_close(
        collect_sorted_rows(queries.dataset_drift(spark, data_dir)),
        sorted((series_id, *row) for series_id, row in drift_by_series.items()),
    )

    r2_by_run = run_duckdb_statement(data_dir, "metric_r2").set_index("run_id").test_r2
    expected = [
        (
            series_id,
            run_id,
            bool(
                r2_by_run.get(run_id, 1) < 0.5
                or series_id in drift_by_series
                and drift_by_series[series_id][3]
            ),
        )
        for series_id, run_id in run_duckdb_statement(
            data_dir, "current_runs"
        ).itertuples(index=False)
    ]
    assert collect_sorted_rows(
        queries.reselection_candidates(spark, data_dir),
        "series_id",
        "run_id",
        "reselect",
    ) == sorted(expected)


def test_gauges_report_test_metrics_and_top_feature_drift(
    spark, data_dir, column_drift
):
    current_runs = run_duckdb_statement(data_dir, "current_runs")
    expected_drift = [
        (
            row.series_id,
            row.feature,
            row.run_id,
            row.importance_rank,
            round(drift_result[2], 3),
            drift_result[1],
        )
        for row in run_duckdb_statement(data_dir, "top_k_features")
        .merge(current_runs)
        .query("monitored")
        .itertuples()
        if (drift_result := column_drift.get((row.series_id, row.feature)))
    ]
    assert_rows_close(
        collect_sorted_rows(queries.top_feature_drift(spark, data_dir)),
        sorted(expected_drift),
    )

    metrics = (
        run_duckdb_statement(data_dir, "regression_metrics")
        .query("split_name == 'test'")
        .merge(current_runs)
    )
    expected_gauges = [
        (series_id, "ml_feature_drift_score", feature, run_id, score)
        for series_id, feature, run_id, _, score, _ in expected_drift
    ] + [
        (row.series_id, f"ml_model_{row.variable}", None, row.run_id, row.value)
        for row in metrics.melt(["series_id", "run_id"], ["r2", "rmse", "smape"])
        .dropna()
        .itertuples()
    ]
    assert_rows_close(
        collect_sorted_rows(queries.metric_publish(spark, data_dir)),
        sorted(expected_gauges),
    )


def assert_estimates_match_reference(estimates, groups):
    assert [row[0] for row in estimates] == sorted(groups)
    for name, n_baseline, n_current, ks, score, drifted in estimates:
        baseline, current = groups[name]
        exact_score = by_hand.wasserstein(baseline, current)[0]
        assert (n_baseline, n_current, drifted) == (
            len(baseline),
            len(current),
            score >= 0.1,
        )
        assert abs(ks - by_hand.ks_statistic(baseline, current)) <= 0.005
        assert abs(score - exact_score) <= 0.006 + 0.002 * exact_score


def test_estimated_distances_are_within_tolerance_for_edge_case_distributions(spark):
    rng = np.random.default_rng(2)
    groups = {
        "constant_baseline": (np.full(5000, 7.0), 7 + rng.normal(0, 1e-4, 5000)),
        "heavy_tails": (rng.lognormal(0, 4, 20000), rng.lognormal(0.2, 4, 9000)),
        "one_far_outlier": (
            rng.normal(size=20000),
            np.append(rng.normal(size=20000), 1e9),
        ),
        "single_values": (np.array([1.0]), np.array([2.0])),
        "ties": (rng.integers(0, 3, 8000), rng.integers(0, 4, 50)),
    }
    assert_estimates_match_reference(
        collect_sorted_rows(
            sketches.estimate_drift_distances(
                create_samples_df(spark, groups | {"one_sided": ([], [1])})
            )
        ),
        groups,
    )


def test_estimated_price_distances_are_within_tolerance(spark, data_dir):
    groups = {
        key[0]: samples
        for key, *samples in get_daily_sample_pairs(
            run_duckdb_statement(data_dir, "finite_prices"), ["feature"]
        )
    }
    assert_estimates_match_reference(
        collect_sorted_rows(queries.approx_drift_distance(spark, data_dir)), groups
    )


def assert_profile_matches_reference(profile, column):
    n_values, n_missing, min_value, max_value, n_distinct, *quartiles = profile
    values = column[~np.isnan(column)]
    assert (n_values, n_missing) == (len(values), len(column) - len(values))
    assert abs(n_distinct - len(set(values))) <= 0.05 * len(set(values))
    if not len(values):
        assert [min_value, max_value, *quartiles] == [None] * 5
        return
    assert (min_value, max_value) == (values.min(), values.max())
    for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
        assert estimate in values
        assert (
            np.mean(values < estimate) <= quantile + 0.002
            and np.mean(values <= estimate) >= quantile - 0.002
        )


def test_profile_handles_high_cardinality_low_cardinality_and_all_null_columns(spark):
    size = 60_000
    columns = {
        "few": np.resize([0.0, -0.0, 1.0], size),
        "many": np.random.default_rng(3).lognormal(size=size),
    }
    df = create_df(
        spark,
        "k int, few double, many double, none double",
        [(1, *pair, None) for pair in zip(*columns.values())],
    )
    profiles = collect_sorted_rows(
        sketches.profile_columns(df.repartition(7), ["k"], ["few", "many", "none"])
    )
    for (_, _, *profile), column in zip(
        profiles, [*columns.values(), np.full(size, np.nan)], strict=True
    ):
        assert_profile_matches_reference(profile, column)


def test_snapshot_profile_matches_reference(spark, data_dir):
    snapshots_by_date = dict(
        list(run_duckdb_statement(data_dir, "snapshot_flatten").groupby("trade_date"))
    )
    profiles = collect_sorted_rows(queries.approx_column_profile(spark, data_dir))
    assert len(profiles) == len(snapshots_by_date) * len(SNAPSHOT_MEASURES)
    for date, feature, *profile in profiles:
        assert_profile_matches_reference(
            profile, snapshots_by_date[date][feature].to_numpy(float)
        )
