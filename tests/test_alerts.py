import math
from collections import Counter
from datetime import timedelta

import pytest

from tests import alerts_by_hand as by_hand
from tests import drift_by_hand
from tests.support import (
    at,
    connect_duckdb,
    create_df,
    run_duckdb_statement,
    collect_sorted_rows,
)
from tidecast.functions.numeric import format_two_decimals
from tidecast.operators import alerts, notices
from tidecast.plans.notify import enqueue_due_notifications, read_published_samples
from tidecast.plans.records import publish_gauges
from tidecast.queries.alerts import alert_messages, training_alert_notices
from tidecast.queries.defaults import CUT_OFF
from tidecast.queries.drift import drift_of_all_runs
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader


@pytest.fixture
def rules(spark):
    return create_df(spark, "alert_rules", by_hand.RULES)


def track(spark, values_by_second):
    return create_df(
        spark,
        "metric_samples",
        [
            (1, "m", "x", at(second), value, at(second))
            for second, value in values_by_second.items()
        ],
    )


def test_alert_fires_only_after_hold_duration(spark, rules):
    samples_df = track(spark, {0: 0.9, 60: 0.5, 100: 0.7, 160: 0.8, 400: 0.1})
    fired_df = alerts.find_fired_episodes(
        samples_df, rules.filter("alert_name = 'high'"), at(1000)
    )
    assert collect_sorted_rows(fired_df) == [
        ("high", 1, "x", at(100), at(160), at(400), 0.8)
    ]


def test_window_start_is_exclusive(spark, rules):
    means_df = alerts.evaluate_window_rules(
        track(spark, {1: 1e300, 2: 0.2, 601: 0.8, 602: 0.8}), rules, at(5001)
    )
    assert collect_sorted_rows(
        means_df, "sampled_at", "n_samples", "window_mean", "breached"
    )[1:] == [
        (at(601), 2, 0.5, False),
        (at(602), 2, 0.8, True),
    ]


@pytest.mark.parametrize(("seed", "cut_off"), [(1, at(60_000)), (2, at(200_000))])
def test_episodes_and_notifications_match_reference_replay(
    spark, rules, warehouse, seed, cut_off
):
    rows = by_hand.generate_random_samples(seed)
    samples_df = create_df(spark, "metric_samples", rows)
    fired_episodes = [
        episode
        for episode in by_hand.compute_alert_episodes(rows, by_hand.RULES, cut_off)
        if episode[4]
    ]
    assert Counter(
        collect_sorted_rows(alerts.find_fired_episodes(samples_df, rules, cut_off))
    ) == Counter(fired_episodes)

    for as_of in (at(30_000), cut_off):
        enqueue_due_notifications(
            warehouse,
            samples_df,
            rules,
            as_of,
            notices.NotificationPolicy(repeat_s=1000),
        )
    outbox = collect_sorted_rows(warehouse[catalog.OUTBOX].read())
    assert Counter(row[:6] for row in outbox) == Counter(
        by_hand.compute_notifications(fired_episodes, cut_off, timedelta(seconds=1000))
    )
    assert {row[4] for row in outbox} == {"first", "changed", "repeat", "resolved"}
    assert all(title and name in message for name, *_, title, message in outbox)


def test_values_are_formatted_with_two_decimals(spark):
    expected = {
        -2.675: "-2.68",
        -0.001: "0.00",
        0.125: "0.13",
        1.005: "1.01",
        1234567.0: "1234567.00",
        1e30: f"{10**30}.00",
    }
    assert (
        dict(
            collect_sorted_rows(
                create_df(spark, "x double", zip(expected)).selectExpr(
                    "x", format_two_decimals("x")
                )
            )
        )
        == expected
    )


def test_every_firing_and_resolution_has_a_complete_message(spark, data_dir):
    episodes = run_duckdb_statement(data_dir, "alert_episodes")
    rules = {
        rule.alert_name: rule
        for rule in spark.read.parquet(f"{data_dir}/alert_rules.parquet").collect()
    }
    expected = {
        (
            row.alert_name,
            row.series_id,
            row.feature_name,
            status,
            event_time,
        ): row.fired_level
        for status, column in (("firing", "fired_at"), ("resolved", "resolved_at"))
        for row in episodes.dropna(subset=column).itertuples()
        for event_time in [getattr(row, column)]
    }
    messages = collect_sorted_rows(alert_messages(spark, data_dir))
    assert Counter(row[:5] for row in messages) == Counter(expected.keys())
    for (
        name,
        series_id,
        feature,
        status,
        event_time,
        severity,
        title,
        value,
        message,
    ) in messages:
        assert float(value) == pytest.approx(
            expected[name, series_id, feature, status, event_time], abs=0.005001
        )
        assert (severity, title) == (rules[name].severity, rules[name].headline)
        assert all(
            str(part) in message
            for part in (
                name,
                series_id,
                feature or "",
                status,
                value,
                rules[name].threshold,
            )
        )


def test_only_low_scoring_models_notify_and_only_once_until_next_publish(
    spark, warehouse
):
    def publish_and_notify(run_id, offset_s, scores):
        publication_rows = [(run_id, series_id, at(offset_s)) for series_id in scores]
        metric_rows = [
            (run_id, series_id, "r2", score)
            for series_id, score in scores.items()
            if score
        ]
        publish_gauges(
            warehouse,
            create_df(
                spark,
                "run_id bigint, series_id bigint, published_at timestamp",
                publication_rows,
            ),
            create_df(
                spark,
                "run_id bigint, series_id bigint, metric string, watched_value double",
                metric_rows,
            ),
        )
        enqueue_due_notifications(
            warehouse, read_published_samples(warehouse), rules_df, at(offset_s + 1000)
        )
        return collect_sorted_rows(
            warehouse[catalog.OUTBOX].read().filter("message IS NOT NULL"),
            "series_id",
            "kind",
        )

    rules_df = create_df(
        spark,
        "alert_rules",
        [("low_r2", "r2", "<", 0.5, 0, 60, 86400, "warning", "Poor fit")],
    )
    assert publish_and_notify(1, 0, {None: 0.1, 1: 0.2, 2: 0.9}) == [
        (None, "first"),
        (1, "first"),
    ]
    assert publish_and_notify(2, 5000, {1: None}) == [
        (None, "first"),
        (1, "first"),
        (1, "resolved"),
    ]


def reference_run_drift(data_dir):
    """Yield ``(run_id, feature, statistic)`` for each monitored feature eligible for the Kolmogorov-Smirnov test."""
    table = run_duckdb_statement(data_dir, "training_table").sort_values("trade_date")
    run_series = (
        connect_duckdb(data_dir).sql("SELECT run_id, series_id FROM training_runs").df()
    )
    monitored = run_duckdb_statement(data_dir, "top_k_features").query(
        "monitored and feature in @table.columns"
    )
    for run in (
        monitored.merge(
            run_duckdb_statement(data_dir, "split_calendar").query("is_valid")
        )
        .merge(run_series)
        .itertuples()
    ):
        series_pdf = table[table.series_id == run.series_id]
        train = series_pdf[
            series_pdf.trade_date.between(run.train_start, run.train_end)
        ].tail(6)
        test = series_pdf[series_pdf.trade_date.between(run.test_start, run.test_end)]
        train_values, test_values = (
            [float(f"{x:.10g}") for x in split_pdf[run.feature] if math.isfinite(x)]
            for split_pdf in (train, test)
        )
        if train_values and test_values and len({*train_values, *test_values}) > 5:
            yield run.run_id, run.feature, drift_by_hand.ks_statistic(
                train_values, test_values
            )


def test_drift_uses_each_runs_monitored_features_and_split_dates(spark, data_dir):
    actual = collect_sorted_rows(
        drift_of_all_runs(spark, data_dir).filter("test_name = 'ks'"),
        "run_id",
        "feature",
        "statistic",
    )
    assert actual == sorted(reference_run_drift(data_dir)) != []


def test_training_run_notifications_match_reference_replay(spark, small_dir):
    inputs = InputReader(spark, small_dir)
    finished_runs = collect_sorted_rows(
        inputs.read("training_runs").filter("ended_at IS NOT NULL"),
        "series_id",
        "ended_at",
        "run_id",
    )
    run_id_by_key = {
        (series_id, ended_at): run_id for series_id, ended_at, run_id in finished_runs
    }
    published_runs = {run_id: key for key, run_id in run_id_by_key.items()}
    superseded_at = {
        key: next_key[1]
        for key, next_key in zip(run_id_by_key, list(run_id_by_key)[1:])
        if key[0] == next_key[0]
    }

    test_metrics = (
        run_duckdb_statement(small_dir, "regression_metrics")
        .query("split_name == 'test'")
        .to_dict("records")
    )
    metric_names = ("r2", "smape", "rmse")
    gauges = [
        (row["run_id"], f"ml_model_{name}", None, row[name])
        for row in test_metrics
        for name in metric_names
    ]
    gauges += [
        (run_id, "ml_feature_drift_score", *drift)
        for run_id, *drift in reference_run_drift(small_dir)
    ]
    samples = [
        (
            published_runs[run_id][0],
            metric,
            feature,
            published_runs[run_id][1],
            round(value, 9),
            None,
        )
        for run_id, metric, feature, value in gauges
        if run_id in published_runs
    ]
    episodes = by_hand.compute_alert_episodes(
        samples, collect_sorted_rows(inputs.read("alert_rules")), CUT_OFF, superseded_at
    )
    expected = [
        (
            *notification,
            run_id_by_key[
                max(
                    key
                    for key in run_id_by_key
                    if key <= (notification[1], notification[3])
                )
            ],
        )
        for notification in by_hand.compute_notifications(
            [episode for episode in episodes if episode[4]], CUT_OFF, timedelta(days=20)
        )
    ]
    assert (
        collect_sorted_rows(training_alert_notices(spark, small_dir))
        == sorted(expected)
        != []
    )
