import pytest

from tests.support import (
    INF,
    assert_same_rows,
    at,
    parse_date,
    create_df,
    collect_sorted_rows,
)
from tidecast.functions.periods import DateRange
from tidecast.operators import feature_sets, features
from tidecast.queries.defaults import CALENDAR
from tidecast.queries.monthly import read_daily_inputs


def create_prices_df(spark, *rows):
    return create_df(
        spark,
        "price_history",
        [
            {"series_id": 1, "trade_date": parse_date(date), **values}
            for date, values in rows
        ],
    )


def test_macro_values_on_dates_without_a_price_row_are_ignored(spark):
    macro_df = create_df(
        spark,
        "macro_metrics",
        [
            (parse_date("2025-01-01"), 10, INF, 0, 0),
            (parse_date("2025-01-02"), 20, 0, 0, 0),
        ],
    )
    filled_df = features.build_filled_daily(
        create_prices_df(spark, ("2025-01-01", {}), ("2025-01-03", {})), macro_df
    )
    assert collect_sorted_rows(filled_df, "fed_rate", "sp500_index") == [
        (10, None),
        (10, None),
    ]


def test_monthly_premium_is_computed_from_mean_prices(spark):
    daily_df = create_prices_df(
        spark,
        ("2024-12-31", {"spot_high": 9}),
        ("2025-01-01", {"spot_close": 100, "futures_close": 110}),
        ("2025-01-02", {"spot_close": 200, "futures_close": 200}),
    )
    base_df = features.build_monthly_base(
        daily_df,
        create_df(spark, "macro_metrics", []),
        DateRange(parse_date("2025-01-01"), parse_date("2025-01-31")),
    )
    assert collect_sorted_rows(
        base_df, "premium_rate", "spot_high", "spot_high_change"
    ) == [(pytest.approx(10 / 3), None, 0)]


def test_premium_requires_both_close_columns(spark):
    with pytest.raises(ValueError, match="futures_close"):
        features.add_premium(create_prices_df(spark).drop("futures_close"))


def test_features_are_independent_of_future_rows_other_series_and_row_order(
    spark, data_dir
):
    daily_df, macro_df = read_daily_inputs(spark, data_dir)
    full_df = features.build_monthly_features(daily_df, macro_df, CALENDAR.scan)
    subset_filter = (
        f"series_id = {full_df.first().series_id} AND trade_date < DATE'2024-01-01'"
    )
    subset_df = features.build_monthly_features(
        daily_df.filter(subset_filter).repartition(5), macro_df, CALENDAR.scan
    )
    assert (len(full_df.columns), len(features.FEATURES)) == (104, 99)
    assert not subset_df.isEmpty()
    assert_same_rows(subset_df, full_df.filter(subset_filter))


def test_latest_feature_set_is_selected_even_if_empty(spark):
    x_cols_by_file = {
        (1, "selected_features_2024-01-01.json"): ["a"],
        (1, "selected_features_2024-02-29.json"): None,
        (1, "selected_features_2025-02-29.json"): ["b"],
        (2, "Selected_features_2024-01-01.json"): ["c"],
        (2, "selected_features_2024-1-1.json"): ["c"],
        (2, "selected_features_2024-01-01.json\n"): ["c"],
    }
    files_df = create_df(
        spark,
        "feature_sets",
        [(*key, x_cols, "y", "t") for key, x_cols in x_cols_by_file.items()],
    )
    assert collect_sorted_rows(
        feature_sets.get_latest_versions(feature_sets.parse_version_dates(files_df))
    ) == [(1, parse_date("2024-02-29"), None, "y", "t")]
    assert collect_sorted_rows(feature_sets.find_series_without_version(files_df)) == [
        (2,)
    ]


def test_projection_skips_unknown_and_duplicate_feature_names(spark):
    feature_sets_df = create_df(
        spark,
        "series_id bigint, x_cols array<string>",
        [(1, ["b", "B", None, "b", "a"]), (2, None), (3, ["z"])],
    )
    values_df = create_df(
        spark,
        "series_id bigint, a double, b double, c double",
        [(series_id, 1, INF, 3) for series_id in range(1, 5)],
    )
    vectors_df = feature_sets.project_vectors(
        values_df,
        feature_sets.get_available_features(feature_sets_df, "abc"),
        ["series_id"],
        "abc",
    )
    assert collect_sorted_rows(
        feature_sets.unpack_vectors(vectors_df, ["series_id"])
    ) == [(1, "a", 1), (1, "b", INF)]
    assert collect_sorted_rows(
        feature_sets.find_missing_features(feature_sets_df, "abc")
    ) == [(1, None), (1, "B"), (3, "z")]


def test_daily_version_comes_from_latest_eligible_run(spark):
    def make_run(run_id, start_offset, ended_at, **importances):
        entries = [
            {"bag_member": 0, "feature": name, "importance": value}
            for name, value in importances.items()
        ]
        return {
            "run_id": run_id,
            "series_id": 1,
            "started_at": at(start_offset),
            "ended_at": ended_at,
            "importances": entries,
        }

    runs = [
        make_run(9, 0, at(9), a=1),
        make_run(1, 5, at(9), a=1),
        make_run(2, 5, at(9), c=0.5, b=0.4),
        make_run(3, 6, None, a=1),
        make_run(4, 7, at(9), a=0),
    ]
    versions_df = feature_sets.get_daily_run_versions(
        create_df(spark, "training_runs", runs)
    )
    assert collect_sorted_rows(versions_df, "version_date", "run_id", "x_cols") == [
        (parse_date("2025-03-01"), 2, ["b", "c"])
    ]
