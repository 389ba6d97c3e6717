"""Test the modelling queries on the input tables, using default settings unless a test overrides them."""

import numpy as np
import pytest

from tests.planted import assert_beats_mean_baseline
from tests.support import parse_date, collect_as_pandas, run_duckdb_statement
from tidecast.models.settings import TuningConfig
from tidecast.operators.features import LABEL
from tidecast.queries import models

KEY_COLUMNS = ["series_id", "trade_date"]


def keys(table):
    return sorted(table[KEY_COLUMNS].itertuples(index=False))


@pytest.fixture(scope="module")
def labelled(data_dir):
    table = run_duckdb_statement(data_dir, "training_table")
    return table[np.isfinite(table[LABEL])]


@pytest.mark.parametrize(
    "query",
    [
        models.gbt_fit_basic,
        models.gbt_fit_subspace,
        models.bagging_fit,
        models.model_roundtrip,
    ],
)
def test_fit_scores_all_rows_and_beats_mean_baseline_on_held_out_months(
    spark, data_dir, labelled, query
):
    result = collect_as_pandas(query(spark, data_dir))
    if "member_preds" in result:
        assert len({tuple(member) for member in np.stack(result.member_preds).T}) == 10
    assert keys(result) == keys(labelled)
    assert_beats_mean_baseline(result)


def test_sampled_fit_covers_both_bootstrap_types(spark, data_dir, labelled):
    result = collect_as_pandas(models.gbt_fit_sampled(spark, data_dir))
    for bootstrap in ("bernoulli", "bayesian"):
        assert keys(result[result.bootstrap == bootstrap]) == keys(labelled)
        assert_beats_mean_baseline(result[result.bootstrap == bootstrap])


def test_loaded_model_matches_fitted_model_predictions_for_every_month(spark, data_dir):
    result = collect_as_pandas(models.batch_predict(spark, data_dir))
    assert keys(result) == keys(run_duckdb_statement(data_dir, "monthly_feature_table"))
    assert result.y_pred.tolist() == result.y_pred_fitted.tolist()


def test_forecasts_use_latest_month_per_series(spark, data_dir):
    result = collect_as_pandas(models.next_month_forecast(spark, data_dir))
    assert keys(result) == keys(
        run_duckdb_statement(data_dir, "monthly_feature_table")
        .groupby("series_id")
        .trade_date.max()
        .reset_index()
    )
    assert result.prediction_month.max() == "2025-03"
    assert np.isfinite(result.predicted_change).all()


def test_backtest_beats_expanding_mean_baseline(spark, data_dir, labelled):
    result = collect_as_pandas(models.walk_forward_backtest(spark, data_dir))
    assert keys(result) == keys(labelled[labelled.split_name == "test"])
    for row in result.itertuples():
        prior_labels = labelled[LABEL][labelled.trade_date < row.trade_date]
        assert (row.n_train, row.y_baseline) == (
            len(prior_labels),
            pytest.approx(prior_labels.mean()),
        )
    assert ((result.y_true - result.y_pred) ** 2).sum() < (
        (result.y_true - result.y_baseline) ** 2
    ).sum()


def test_search_flags_trial_with_lowest_mean_rmse(spark, small_dir):
    result = collect_as_pandas(
        models.hyperparameter_search(
            spark, small_dir, TuningConfig(trials=2, tree_counts=(1, 2))
        )
    )
    scores = result.groupby("trial").fold_rmse.mean()
    assert sorted(set(result.n_train)) == [32, 33, 34, 35]
    np.testing.assert_allclose(result.score, result.trial.map(scores))
    assert result.trial[result.is_best].tolist() == [scores.idxmin()] * 4


def test_adaptive_search_batches_trials_by_wave_size(spark, small_dir):
    tuning = TuningConfig(trials=3, wave_size=2, folds=1, tree_counts=(1, 2))
    result = collect_as_pandas(
        models.adaptive_search(spark, small_dir, tuning)
    ).sort_values("trial")
    assert result.wave.tolist() == [0, 0, 1]
    assert result.best_score_so_far.tolist() == result.score.cummin().tolist()


def test_most_correlated_feature_is_selected(spark, data_dir):
    result = collect_as_pandas(models.importance_select(spark, data_dir)).sort_values(
        "importance_rank"
    )
    correlations = (
        run_duckdb_statement(data_dir, "correlation_select")
        .set_index("feature")
        .abs_corr.drop(LABEL)
    )
    assert result.importance_rank.tolist() == list(range(1, 100))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    assert correlations.idxmax() in set(result.feature[result.selected])


def get_usable_labels_by_series(data_dir, split):
    projected = run_duckdb_statement(data_dir, "feature_projection")
    projected = projected[
        (projected.split_name == split) & np.isfinite(projected[LABEL])
    ]
    return projected.drop_duplicates(KEY_COLUMNS).groupby("series_id")[LABEL]


@pytest.mark.parametrize("query", [models.per_series_training, models.best_model_refit])
def test_per_series_models_beat_train_mean_baseline(spark, data_dir, query):
    result = collect_as_pandas(query(spark, data_dir))
    train_means = result.series_id.map(
        get_usable_labels_by_series(data_dir, "train").mean()
    )
    assert_beats_mean_baseline(
        result.assign(
            y_true=result.y_true - train_means, y_pred=result.y_pred - train_means
        ),
        ["train"],
    )
    assert sorted(result.series_id[result.split_name == "forecast"]) == sorted(
        set(result.series_id)
    )


def test_per_series_cycle_reports_every_series_using_refreshed_prices(spark, data_dir):
    result = (
        collect_as_pandas(models.per_series_cycle(spark, data_dir))
        .set_index("series_id")
        .sort_index()
    )
    prices = (
        run_duckdb_statement(data_dir, "price_history_refresh")
        .set_index(KEY_COLUMNS)
        .sort_index()
        .spot_close
    )
    assert result.index.tolist() == prices.index.unique("series_id").tolist()
    assert (
        result.n_train[result.n_train > 0].to_dict()
        == get_usable_labels_by_series(data_dir, "train").size().to_dict()
    )
    assert (result.trained == (result.n_train >= 5)).all()
    assert result.loc[~result.trained, "trade_date":].isna().all(axis=None)
    assert result.test_rmse.mean() < result.baseline_rmse.mean()
    for series_id, row in result[result.trained].iterrows():
        month_prices = prices[series_id].ffill()[
            row.trade_date.replace(day=1) : row.trade_date
        ]
        assert row.spot_close == pytest.approx(month_prices.mean()) and np.isfinite(
            row.predicted_change
        )


def test_track_record_joins_stored_forecasts_to_actuals(spark, data_dir):
    result = collect_as_pandas(models.forecast_track_record(spark, data_dir))
    assert result.groupby("as_of").prediction_month.max().tolist() == [
        "2025-01",
        "2025-02",
        "2025-03",
    ]
    assert (result.version_date <= result.as_of).all() and not result.duplicated(
        ["series_id", "as_of"]
    ).any()
    assert np.isfinite(result[["best_score", "predicted_change"]]).all(axis=None)

    latest = result[result.as_of == parse_date("2025-03-21")].set_index("series_id")
    train_labels = get_usable_labels_by_series(data_dir, "train")
    assert (
        latest.n_train.to_dict()
        == train_labels.size()[train_labels.size() >= 5].to_dict()
    )
    np.testing.assert_allclose(
        latest.baseline_change, train_labels.mean()[latest.index]
    )

    base_features = run_duckdb_statement(data_dir, "monthly_base_features")
    changes = {
        (row.series_id, f"{row.trade_date:%Y-%m}"): row.spot_close_change
        for row in base_features.itertuples()
    }
    actual = [
        changes.get(key, np.nan)
        for key in zip(result.series_id, result.prediction_month)
    ]
    np.testing.assert_allclose(result.forecast_error, result.predicted_change - actual)


def test_champion_per_series_has_lowest_rmse_on_same_test_months(
    spark, data_dir, labelled
):
    result = collect_as_pandas(models.champion_challenger(spark, data_dir))
    assert (
        set(result.as_of) == {parse_date("2025-02-21"), parse_date("2025-03-21")}
        and np.isfinite(result.y_pred).all()
    )
    for series_id, series_rows in result.groupby("series_id"):
        rmse_by_as_of = {}
        test_months = labelled[
            (labelled.series_id == series_id) & (labelled.split_name == "test")
        ]
        for as_of, model_rows in series_rows.groupby("as_of"):
            test_rows = model_rows[model_rows.split_name == "test"]
            assert (
                keys(test_rows) == keys(test_months)
                and len(model_rows) == len(test_rows) + 1
            )
            np.testing.assert_allclose(
                model_rows.test_rmse,
                np.sqrt(((test_rows.y_true - test_rows.y_pred) ** 2).mean()),
            )
            rmse_by_as_of[as_of] = model_rows.test_rmse.fillna(0).max()
        assert (
            series_rows.is_champion
            == (
                series_rows.as_of
                == min(sorted(rmse_by_as_of, reverse=True), key=rmse_by_as_of.get)
            )
        ).all()
    features_by_series = (
        run_duckdb_statement(data_dir, "feature_projection")
        .groupby("series_id")
        .feature.apply(set)
    )
    latest = result[result.as_of == parse_date("2025-03-21")]
    assert all(
        list(row.x_cols) == sorted(features_by_series[row.series_id])
        for row in latest.itertuples()
    )


def test_durable_tuning_resumes_after_interruption_and_improves_on_early_trials(
    spark, data_dir
):
    result = collect_as_pandas(models.durable_tuning(spark, data_dir).orderBy("trial"))
    assert result.trial.tolist() == list(range(100)) and result.learning_rate.is_unique
    assert (result.resumed == (result.trial >= 50)).all() and set(result.trees) == {
        50,
        100,
        150,
        200,
    }
    np.testing.assert_allclose(
        result.score, np.stack(result.fold_rmses).reshape(100, 4).mean(axis=1)
    )
    assert result.trial[result.is_best].tolist() == [result.score.argmin()]
    assert (
        result.score[50:].mean()
        < result.score[:10].mean()
        < result.baseline_score.max()
    )


@pytest.mark.slow
@pytest.mark.parametrize("query", [models.train_and_forecast, models.select_then_train])
def test_tuned_pooled_model_beats_train_mean_baseline(spark, data_dir, labelled, query):
    result = collect_as_pandas(query(spark, data_dir))
    assert keys(result[result.split_name != "forecast"]) == keys(labelled)
    assert_beats_mean_baseline(result)


@pytest.mark.slow
def test_monthly_cycle_forecasts_each_series_once(spark, data_dir):
    result = collect_as_pandas(models.monthly_cycle(spark, data_dir))
    assert result.series_id.is_unique and np.isfinite(result.predicted_change).all()
    assert result.prediction_month.max() == "2025-03"


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [models.hyperparameter_search, models.adaptive_search]
)
def test_search_covers_default_tree_counts(spark, data_dir, query):
    result = collect_as_pandas(query(spark, data_dir))
    assert (
        set(result.trees) >= {50, 100, 150, 200}
        and result.score.nunique() == result.trial.nunique() == 100
    )
    assert (result.is_best == (result.score == result.score.min())).all()
