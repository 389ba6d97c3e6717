import pytest

from tests.support import INF, NAN, at, parse_date, create_df, collect_sorted_rows
from tidecast.operators import evaluation, importance, scaling
from tidecast.operators.timeseries import to_long
from tidecast.plans import records
from tidecast.sources import catalog

MONTH = parse_date("2025-01-31")


def create_predictions_df(spark, rows):
    return create_df(
        spark, "run_predictions", [(*row[:4], MONTH, *row[4:]) for row in rows]
    )


def make_prediction_rows(run_id, *pairs):
    return [(run_id, "test", None, None, *pair) for pair in pairs]


@pytest.fixture
def wide(spark):
    rows = [
        (1, 2, 1, 1, 1e12 + 1),
        (2, 4, 1, -1, 1e12 + 2),
        (3, INF, 1, -1, 1e12 + 3),
        (4, 8, 1, 1, 1e12 + 4),
        (INF, 0, 5, 0, 0),
    ]
    return create_df(spark, "y double, a double, c double, z double, far double", rows)


def test_scaler_uses_population_stddev_of_finite_training_values(spark):
    schema = "feature string, value double"
    train_rows = [
        ("x", 1),
        ("x", 2),
        ("x", 3),
        ("x", INF),
        *[("flat", 0.1)] * 3,
        ("none", INF),
    ]
    test_df = create_df(
        spark, schema, [("x", 4), ("x", -INF), ("flat", 0.1), ("none", 1)]
    )
    scaled_df = scaling.apply_scaler(
        test_df, scaling.fit_scaler(create_df(spark, schema, train_rows))
    )
    assert collect_sorted_rows(scaled_df, "feature", "scaled_value") == [
        ("flat", 0),
        ("none", None),
        ("x", None),
        ("x", pytest.approx(6**0.5)),
    ]


def test_error_metrics_handle_edge_cases(spark):
    rows = (
        make_prediction_rows(1, (1, 1), (2, 2), (3, 5), (3, 5), (NAN, 1), (1, None))
        + make_prediction_rows(2, (1, 2))
        + make_prediction_rows(3, (7, 7), (7, 8))
        + [(4, "test", trial, None, 0, 0) for trial in (0, 1)]
    )
    metrics = collect_sorted_rows(
        evaluation.compute_split_metrics(create_predictions_df(spark, rows)),
        "run_id",
        "n_rows",
        "rmse",
        "r2",
        "smape",
    )
    assert metrics[0] == pytest.approx((1, 3, 1.154701, -1, 16.666667))
    assert [row[3] for row in metrics[1:]] == [None, 0, 1]
    assert metrics[3][4] == 0


def test_best_trial_uses_mean_fold_score_and_excludes_failed_trials(spark):
    errors_by_trial = {0: [0, None], 1: [3, -4 - 1e-12], 2: [3, -4], 3: [9, 9]}
    rows = [
        (1, "cv", trial, fold, 0, error)
        for trial, fold_errors in errors_by_trial.items()
        for fold, error in enumerate(fold_errors)
    ]
    logged_trials = [
        None,
        {"trial": 1, "model_family": "basic", "params": "{}"},
        {"trial": 1, "model_family": "sampled"},
    ]
    runs_df = create_df(
        spark, "training_runs", [{"run_id": 1, "series_id": 5, "trials": logged_trials}]
    )
    best_trials_df = evaluation.select_best_trials(
        evaluation.score_trials(create_predictions_df(spark, rows)), runs_df
    )
    assert collect_sorted_rows(best_trials_df) == [
        (1, 5, 1, pytest.approx(3.5), 3, "basic", "{}")
    ]


def test_top_features_treat_missing_importance_as_zero_and_break_ties_by_name(spark):
    importances = [
        (0, "b", 0.1 + 0.2),
        (1, "a", 0.3),
        (1, "b", NAN),
        (2, "c", None),
        (None, "d", 1.0),
        (3, None, 1.0),
        None,
    ]
    runs_df = create_df(
        spark,
        "training_runs",
        [
            {"run_id": 1, "series_id": 1, "importances": importances},
            {"run_id": 2, "series_id": 1},
        ],
    )
    assert collect_sorted_rows(
        importance.select_top_features(runs_df),
        "importance_rank",
        "feature",
        "importance",
        "selected",
    ) == [
        (1, "a", pytest.approx(0.1), True),
        (2, "b", pytest.approx(0.1), True),
        (3, "c", 0, False),
    ]


def test_log_runs_is_idempotent(spark, warehouse):
    first_run = {
        "run_id": 1,
        "series_id": 1,
        "started_at": at(0),
        "ended_at": at(1.005),
        "model_list": ["a", None, "b"],
    }
    second_run = {
        "run_id": 2,
        "series_id": 1,
        "started_at": at(0),
        "model_list": [],
        "bagging_fraction": NAN,
    }
    for runs in ([first_run], [first_run, second_run]):
        records.log_runs(
            warehouse,
            create_df(spark, "training_runs", runs),
            create_predictions_df(spark, make_prediction_rows(1, (1, 1), (1, 1))),
        )
    assert collect_sorted_rows(
        warehouse[catalog.RUN_LOG].read(),
        "run_id",
        "entry_name",
        "text_value",
        "number_value",
    ) == [
        (1, "model_list", "a,b", None),
        (1, "test_rmse", None, 0),
        (1, "test_sample_size", None, 1),
        (1, "test_smape", None, 0),
        (1, "training_time", None, 1.01),
        (2, "model_list", "", None),
    ]
    assert warehouse[catalog.TEST_PREDICTIONS].read().count() == 1


def test_publishing_replaces_all_gauges_of_a_series(spark, warehouse):
    def publish(run_id_by_series, gauges):
        publication_rows = [
            (series_id, run_id, at(run_id))
            for series_id, run_id in run_id_by_series.items()
        ]
        publications_df = create_df(
            spark,
            "series_id bigint, run_id bigint, published_at timestamp",
            publication_rows,
        )
        schema = "series_id bigint, metric string, feature_name string, run_id bigint, metric_value double"
        records.publish_gauges(
            warehouse, publications_df, create_df(spark, schema, gauges)
        )

    old_gauges = [
        (1, "r2", None, 1, 0.1),
        (1, "drift", "x", 1, 0.2),
        (2, "r2", None, 2, 0.3),
        (3, "r2", None, 3, 0.4),
    ]
    new_gauge = (1, "r2", None, 4, 0.9)
    publish({1: 1, 2: 2, 3: 3}, old_gauges)
    publish({1: 4, 2: 4}, [(*new_gauge[:4], 0.8)])
    publish({1: 4, 2: 4}, [new_gauge])
    publish({1: 4, 2: 4}, [new_gauge])
    publish({1: 1, 2: 2}, old_gauges[:3])
    assert collect_sorted_rows(warehouse[catalog.MODEL_GAUGES].read()) == [
        new_gauge,
        old_gauges[3],
    ]
    history = collect_sorted_rows(
        warehouse[catalog.METRIC_HISTORY].read(), "run_id", "metric_value"
    )
    assert history == [(1, 0.1), (1, 0.2), (2, 0.3), (3, 0.4), (4, 0.9)]
