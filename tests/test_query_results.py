"""Test that queries with a reference SQL statement return the same rows as DuckDB."""

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tidecast.queries import (
    alerts,
    daily,
    drift,
    monthly,
    runs,
    snapshots,
    sql,
    streams,
)

QUERIES_WITH_SQL = {
    name: getattr(module, name)
    for module in (snapshots, daily, monthly, runs, drift, alerts, streams)
    for name in sql.names()
    if hasattr(module, name)
}


def assert_matches_duckdb(spark, data_dir: str, query_name: str) -> None:
    assert_same_rows(
        QUERIES_WITH_SQL[query_name](spark, data_dir),
        connect_duckdb(data_dir).sql(sql.build_statement(query_name)).to_arrow_table(),
    )


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_collect",
        "consume_once",
        "keyed_upsert",
        "indicator_normalize",
        "split_calendar",
        "monthly_base_features",
        "alert_digest",
    ],
)
def test_result_is_independent_of_session_timezone_and_sql_config(
    spark, small_dir, configure, name
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_duckdb(spark, small_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_assemble",
        "snapshot_rejects",
        "latest_snapshot",
        "data_refresh",
        "monthly_feature_table",
        "best_trial",
        "rolling_drift_alert",
        "alert_digest",
        "price_breakouts",
    ],
)
def test_query_matches_duckdb_with_nulls_and_duplicates(spark, data_root, name):
    assert_matches_duckdb(spark, str(data_root / "odd"), name)
