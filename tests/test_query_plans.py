"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from tests.support import assert_same_rows
from tidecast.queries import alerts, daily, drift, monthly, runs, snapshots


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(query) -> str:
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        daily.ohlcv_normalize,
        daily.pct_change,
        daily.latest_row,
        snapshots.snapshot_flatten,
        snapshots.snapshot_assemble,
        monthly.monthly_feature_table,
        monthly.target_correlation,
        monthly.expanding_folds,
        drift.drift_by_column,
    ],
)
def test_query_uses_a_single_shuffle(plan_of, query):
    assert len(re.findall(r"\bExchange ", plan_of(query))) == 1


@pytest.mark.parametrize(
    "query",
    [
        daily.calendar_spine_join,
        snapshots.snapshot_forward_fill,
        runs.split_profile,
        runs.lookback_slice,
        drift.reselection_candidates,
        alerts.alert_messages,
    ],
)
def test_query_avoids_cross_joins_single_partitions_python_udfs_and_forced_broadcasts(
    plan_of, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(query)
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|Pandas|Broadcast", plan
    )


def test_date_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    assert "GreaterThanOrEqual(trade_date,2020-09-01)" in plan_of(
        monthly.monthly_feature_table
    )
    assert "struct<series_id:bigint,trade_date:date,spot_close:double>" in plan_of(
        runs.forecast_vs_actual
    )
    assert "payload" not in plan_of(snapshots.closed_day_scan)


@pytest.mark.parametrize("query", [alerts.threshold_alerts, alerts.rolling_drift_alert])
def test_max_age_filter_is_pushed_down(plan_of, query):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(sampled_at,2025-02-1[89]", plan_of(query)
    )


def test_json_payload_is_parsed_once(plan_of):
    assert plan_of(snapshots.daily_snapshot_mean).count("from_json(") == 1


@pytest.mark.parametrize(
    "query", [drift.drift_jensen_shannon, drift.drift_chi_square, alerts.alert_episodes]
)
def test_query_branches_reuse_a_single_scan_of_the_large_table(
    spark, small_dir, capsys, configure, query
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    result_df = query(spark, small_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[series_id", final_plan)) == 1


def test_refresh_slice_skips_unneeded_month_partitions(
    spark, small_dir, landing, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    prices_df = spark.read.parquet(f"{small_dir}/price_history.parquet").where(
        "trade_date >= DATE'2024-01-01'"
    )
    prices_with_month_df = prices_df.selectExpr(
        "*", "left(string(trade_date), 7) AS month"
    )
    prices_with_month_df.write.partitionBy("month").parquet(
        str(landing / "price_history.parquet")
    )
    (landing / "training_runs.parquet").symlink_to(f"{small_dir}/training_runs.parquet")
    # Add a deliberately corrupt file so that any scan reading this partition fails.
    (landing / "price_history.parquet" / "month=2024-03" / "broken.parquet").write_text(
        "not Parquet"
    )
    assert_same_rows(
        runs.refresh_slice(spark, str(landing)), runs.refresh_slice(spark, small_dir)
    )
