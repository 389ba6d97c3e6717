"""Queries for feature selection and for fitting, tuning and applying forecasting models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql import literal, create_local_df
from tidecast.models import pooled, validation
from tidecast.models.search import Trial, best_trial
from tidecast.models.settings import (
    FEATURE_SELECTION_CONFIG,
    BaggingConfig,
    BoostingConfig,
    TuningConfig,
)
from tidecast.operators import features
from tidecast.operators.features import FEATURES, LABEL
from tidecast.operators.importance import rank_features
from tidecast.plans import (
    champions,
    cycle,
    history,
    selection,
    series_training,
    training,
)
from tidecast.plans.records import JobRun, load_current_feature_sets
from tidecast.plans.selection import Selection
from tidecast.plans.training import Training
from tidecast.plans.tuning import tune
from tidecast.queries import defaults, runs
from tidecast.queries.defaults import AS_OF, CALENDAR
from tidecast.queries.monthly import (
    read_daily_inputs,
    monthly_base_features,
    monthly_feature_table,
    training_table,
)
from tidecast.schemas import DAY_KEY
from tidecast.session import run_concurrently, materialize
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.drop_infinite_labels(training_table(spark, data_dir)))


def _build_design_matrix(df: DataFrame) -> pooled.DesignMatrix:
    return pooled.DesignMatrix.prepare(
        df.filter("split_name = 'train'"), FEATURES, LABEL
    )


def _fit_forecaster(
    design: pooled.DesignMatrix,
    boosting: BoostingConfig,
    bagging: BaggingConfig = BaggingConfig(),
) -> pooled.Forecaster:
    return pooled.Forecaster.of(
        design, pooled.fit_bagged_models(design, boosting, bagging)
    )


def _score_rows(forecaster: pooled.Forecaster, df: DataFrame) -> DataFrame:
    return forecaster.predict(df, [*DAY_KEY, "split_name", LABEL]).withColumnRenamed(
        LABEL, "y_true"
    )


def _save_and_reload(forecaster: pooled.Forecaster, df: DataFrame) -> pooled.Forecaster:
    warehouse = Warehouse.scratch(df.sparkSession)
    training.save_model(JobRun(warehouse, "fit", AS_OF), forecaster, df)
    return training.load_model(warehouse)


def gbt_fit_basic(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Fit gradient-boosted trees on all training rows and features, and return train and test predictions."""
    labelled_df = _load_labelled_rows(spark, data_dir)
    return _score_rows(
        _fit_forecaster(_build_design_matrix(labelled_df), boosting), labelled_df
    ).drop("member_preds")


def gbt_fit_sampled(
    spark: SparkSession,
    data_dir: str,
    bernoulli: BoostingConfig = BoostingConfig(
        "sampled", bootstrap="bernoulli", row_fraction=0.8
    ),
    bayesian: BoostingConfig = BoostingConfig("sampled", bootstrap="bayesian"),
) -> DataFrame:
    """Return train and test predictions of two boosted models, using Bernoulli sampling and Bayesian reweighting."""
    labelled_df = _load_labelled_rows(spark, data_dir)
    design = _build_design_matrix(labelled_df)

    def fit_and_predict(boosting: BoostingConfig) -> DataFrame:
        scored_df = _score_rows(_fit_forecaster(design, boosting), labelled_df)
        return scored_df.selectExpr(
            f"{literal(boosting.bootstrap)} AS bootstrap", "* EXCEPT (member_preds)"
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            [partial(fit_and_predict, bernoulli), partial(fit_and_predict, bayesian)],
        )
    )


def gbt_fit_subspace(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = BoostingConfig(
        "subspace", depth=5, leaves=32, row_fraction=0.8, feature_fraction=0.7
    ),
) -> DataFrame:
    """Fit leaf-limited boosted trees with row and feature subsampling, and return train and test predictions."""
    return gbt_fit_basic(spark, data_dir, boosting)


def bagging_fit(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = BoostingConfig(),
    bagging: BaggingConfig = BaggingConfig(members=10),
) -> DataFrame:
    """Fit an ensemble on bootstrap samples and return its mean and per-member predictions."""
    labelled_df = _load_labelled_rows(spark, data_dir)
    return _score_rows(
        _fit_forecaster(_build_design_matrix(labelled_df), boosting, bagging),
        labelled_df,
    )


def batch_predict(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Save and reload a model and its scaler, then score every unscaled monthly row with both copies."""
    monthly_df = materialize(monthly_feature_table(spark, data_dir))
    forecaster = _fit_forecaster(
        _build_design_matrix(
            materialize(features.build_training_rows(monthly_df, CALENDAR))
        ),
        boosting,
    )
    fitted_preds_df = forecaster.predict(
        monthly_df, [*DAY_KEY, *FEATURES]
    ).withColumnRenamed("y_pred", "y_pred_fitted")
    reloaded_preds_df = _save_and_reload(forecaster, monthly_df).predict(
        fitted_preds_df, [*DAY_KEY, "y_pred_fitted"]
    )
    return training.with_prediction_month(reloaded_preds_df).select(
        *DAY_KEY, "prediction_month", "y_pred", "y_pred_fitted"
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = BoostingConfig(),
    bagging: BaggingConfig = BaggingConfig(members=10),
) -> DataFrame:
    """Save and reload a bagged ensemble, and return its train and test predictions."""
    labelled_df = _load_labelled_rows(spark, data_dir)
    return _score_rows(
        _save_and_reload(
            _fit_forecaster(_build_design_matrix(labelled_df), boosting, bagging),
            labelled_df,
        ),
        labelled_df,
    )


def next_month_forecast(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Forecast each series from its latest month, using one untuned model fitted on all labelled months."""
    monthly_df = Training(AS_OF).months(*read_daily_inputs(spark, data_dir))
    forecaster = _fit_forecaster(
        pooled.DesignMatrix.prepare(monthly_df, FEATURES, LABEL), boosting
    )
    forecasts_df = training.with_prediction_month(
        forecaster.predict(monthly_df.filter("split_name = 'forecast'"))
    )
    return forecasts_df.selectExpr(
        *DAY_KEY, "prediction_month", "y_pred AS predicted_change"
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Backtest monthly retraining over the test months against an expanding-mean baseline."""
    return validation.walk_forward(
        _load_labelled_rows(spark, data_dir), FEATURES, LABEL, boosting
    )


def _run_search(
    spark: SparkSession, data_dir: str, tuning: TuningConfig
) -> tuple[list[validation.Fold], Sequence[Trial]]:
    search = tune(
        JobRun(Warehouse.scratch(spark), "tune", AS_OF),
        _build_design_matrix(_load_labelled_rows(spark, data_dir)),
        tuning,
    )
    return search.folds, search.trials


_TRIAL_PARAMS_SCHEMA = {
    "model_family": "string",
    "trees": "int",
    "depth": "int",
    "learning_rate": "double",
}


def _get_trial_params(trial: Trial) -> tuple:
    return (
        trial.boosting.family,
        trial.boosting.trees,
        trial.boosting.depth,
        trial.boosting.learning_rate,
    )


def hyperparameter_search(
    spark: SparkSession, data_dir: str, tuning: TuningConfig = defaults.RANDOM_SEARCH
) -> DataFrame:
    """Run a random search over model families and hyperparameters, store the trials and return per-fold errors."""
    folds, trials = _run_search(spark, data_dir, tuning)
    best = best_trial(trials)
    schema = {
        "trial": "int",
        "fold": "int",
        "validation_date": "date",
        "n_train": "bigint",
        "n_validation": "bigint",
    }
    schema |= _TRIAL_PARAMS_SCHEMA | {
        "fold_rmse": "double",
        "score": "double",
        "is_best": "boolean",
    }
    rows = [
        (trial.number, fold_index, fold.validated.end, fold.n_train, fold.n_validation)
        + (
            *_get_trial_params(trial),
            trial.fold_errors[fold_index],
            trial.score,
            trial is best,
        )
        for trial in trials
        for fold_index, fold in enumerate(folds)
    ]
    return create_local_df(spark, schema, rows)


def adaptive_search(
    spark: SparkSession, data_dir: str, tuning: TuningConfig = defaults.ADAPTIVE_SEARCH
) -> DataFrame:
    """Run trials in batches, each proposed from all earlier scores, and return them with the running best score."""
    _, trials = _run_search(spark, data_dir, tuning)
    best = best_trial(trials)
    schema = {"trial": "int", "wave": "int", **_TRIAL_PARAMS_SCHEMA, "params": "string"}
    schema |= {"score": "double", "best_score_so_far": "double", "is_best": "boolean"}
    rows = [
        (trial.number, trial.wave, *_get_trial_params(trial), trial.boosting.to_json())
        + (trial.score, best_trial(trials[: trial.number + 1]).score, trial is best)
        for trial in trials
    ]
    return create_local_df(spark, schema, rows)


def importance_select(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = FEATURE_SELECTION_CONFIG,
) -> DataFrame:
    """Rank all monthly features by importance in a pooled model and flag the top 20."""
    importances_df = selection.pooled_importances(
        _load_labelled_rows(spark, data_dir), FEATURES, LABEL, boosting
    )
    return rank_features(importances_df, keys=[]).drop("monitored")


def two_stage_selection(
    spark: SparkSession, data_dir: str, settings: Selection = Selection(AS_OF)
) -> DataFrame:
    """Return the features that pass both selection stages on the pooled series, and store the final set."""
    return selection.select_for_all(
        Warehouse.scratch(spark), *read_daily_inputs(spark, data_dir), settings
    )


def per_series_selection(
    spark: SparkSession, data_dir: str, settings: Selection = Selection(AS_OF)
) -> DataFrame:
    """Return the features that pass both selection stages for each series, and store the final sets."""
    return selection.select_for_each(
        Warehouse.scratch(spark), *read_daily_inputs(spark, data_dir), settings
    )


def _prepare_training_inputs(
    spark: SparkSession, data_dir: str, settings: Training
) -> tuple[Warehouse, DataFrame, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    feature_sets_df = load_current_feature_sets(InputReader(spark, data_dir), warehouse)
    return (
        warehouse,
        settings.months(*read_daily_inputs(spark, data_dir)),
        feature_sets_df,
    )


def train_and_forecast(
    spark: SparkSession, data_dir: str, settings: Training = defaults.POOLED_TRAINING
) -> DataFrame:
    """Tune, bag and publish one model for all series, and return its train, test and next-month predictions."""
    return training.train_for_all(
        *_prepare_training_inputs(spark, data_dir, settings), settings
    )


def durable_tuning(
    spark: SparkSession,
    data_dir: str,
    settings: Training = defaults.POOLED_TRAINING,
    stop_after: int = defaults.TRIALS_BEFORE_STOP,
) -> DataFrame:
    """Stop a search after ``stop_after`` trials, resume it, and return the trial log with a mean-baseline score."""
    run_tuning = partial(
        training.tune_for_all, *_prepare_training_inputs(spark, data_dir, settings)
    )
    run_tuning(replace(settings, tuning=replace(settings.tuning, trials=stop_after)))
    search = run_tuning(settings)
    params_expr = (
        "from_json(params, 'trees int, depth int, learning_rate double') AS drawn"
    )
    return (
        search.ledger.read()
        .selectExpr("*", params_expr)
        .selectExpr(
            "trial",
            "resumed",
            "drawn.*",
            "fold_rmses",
            "aggregate(fold_rmses, 0D, (total, rmse) -> total + rmse) / size(fold_rmses) AS score",
            f"{literal(fmean(fold.baseline_rmse for fold in search.folds))} AS baseline_score",
            f"trial = {best_trial(search.trials).number} AS is_best",
        )
    )


def per_series_training(
    spark: SparkSession, data_dir: str, settings: Training = defaults.SERIES_TRAINING
) -> DataFrame:
    """Tune, bag and publish a model for every series, and return its train, test and next-month predictions."""
    return series_training.train_each(
        *_prepare_training_inputs(spark, data_dir, settings), settings
    )


def best_model_refit(
    spark: SparkSession, data_dir: str, settings: Training = Training(AS_OF)
) -> DataFrame:
    """Refit every series' model with its best logged hyperparameters, and return its predictions."""
    best_trials_df = runs.best_trial(spark, data_dir)
    return series_training.refit_each(
        *_prepare_training_inputs(spark, data_dir, settings), best_trials_df, settings
    )


def monthly_cycle(
    spark: SparkSession, data_dir: str, settings: Training = defaults.POOLED_TRAINING
) -> DataFrame:
    """Refresh the daily tables from the raw feeds, retrain on them, and return every series' forecast."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return cycle.refresh_and_forecast(
        inputs, warehouse, load_current_feature_sets(inputs, warehouse), settings
    )


def per_series_cycle(
    spark: SparkSession, data_dir: str, settings: Training = defaults.SERIES_TRAINING
) -> DataFrame:
    """Refresh the daily tables, retrain one model per series, and return each series' forecast and test error."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return cycle.refresh_and_forecast_each(
        inputs, warehouse, load_current_feature_sets(inputs, warehouse), settings
    )


def select_then_train(
    spark: SparkSession, data_dir: str, settings: Training = defaults.POOLED_TRAINING
) -> DataFrame:
    """Select one feature set over all series, train on exactly that set, and return the model's predictions."""
    return cycle.select_and_train(
        Warehouse.scratch(spark), *read_daily_inputs(spark, data_dir), settings
    )


def forecast_track_record(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.TRACKED_RUN_DATES,
    settings: Training = defaults.SERIES_TRAINING,
) -> DataFrame:
    """Backfill per-series training for each run date and compare the stored forecasts with actuals."""
    warehouse = Warehouse.scratch(spark)
    history.catch_up(
        InputReader(spark, data_dir),
        warehouse,
        *read_daily_inputs(spark, data_dir),
        settings,
        run_dates,
    )
    return history.stored_track_record(
        warehouse, monthly_base_features(spark, data_dir, settings.calendar)
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.CHAMPION_CHALLENGER_DATES,
    settings: Training = defaults.SERIES_TRAINING,
) -> DataFrame:
    """Compare last month's and this month's model per series on the same holdout months, and flag the better one."""
    warehouse = Warehouse.scratch(spark)
    daily_inputs = read_daily_inputs(spark, data_dir)
    history.catch_up(
        InputReader(spark, data_dir), warehouse, *daily_inputs, settings, run_dates
    )
    return champions.crown(warehouse, settings.months(*daily_inputs), settings)
