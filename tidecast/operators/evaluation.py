"""Evaluate logged predictions: error metrics, cross-validation scores and historical forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidecast.functions.clock import month_label
from tidecast.functions.numeric import is_finite
from tidecast.functions.sql import aggregate_by
from tidecast.operators.features import TARGET
from tidecast.operators.timeseries import get_latest_rows
from tidecast.schemas import DATE_COL, SERIES_COL

# Avoids division by zero in SMAPE when the actual and predicted values are both zero.
SMAPE_EPSILON = 1e-10

_IS_VALID_PREDICTION = f"{is_finite('y_true')} AND {is_finite('y_pred')}"
_SQUARED_ERROR = "(y_true - y_pred) * (y_true - y_pred)"

METRICS = {
    "rmse": f"sqrt(avg({_SQUARED_ERROR}))",
    "r2": f"""CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(y_true) = max(y_true) THEN IF(every(y_true = y_pred), 1D, 0D)
        ELSE 1 - try_divide(avg({_SQUARED_ERROR}), var_pop(y_true)) END""",
    "smape": f"100 * avg(2 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred) + {SMAPE_EPSILON}))",
}


def compute_split_metrics(
    predictions: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Compute train and test RMSE, R-squared and SMAPE per key, over deduplicated rows with finite values."""
    valid_df = predictions.filter(
        f"split_name IN ('train', 'test') AND {_IS_VALID_PREDICTION}"
    ).distinct()
    return aggregate_by(
        valid_df, [*keys, "split_name"], {"n_rows": "count(*)"} | METRICS
    )


def pivot_metric_by_split(metrics: DataFrame, metric: str) -> DataFrame:
    """Pivot a metric into train and test columns per run. A large gap between them indicates overfitting."""
    pivot_aggs = {
        f"{split}_{metric}": f"max(IF(split_name = '{split}', {metric}, NULL))"
        for split in ("train", "test")
    }
    return aggregate_by(metrics, ["run_id"], pivot_aggs)


def score_trials(predictions: DataFrame) -> DataFrame:
    """Score each tuning trial by its mean RMSE across folds. Any invalid prediction makes the score null."""
    cv_predictions = predictions.filter(
        "split_name = 'cv' AND trial IS NOT NULL AND fold IS NOT NULL"
    ).distinct()
    fold_scores = aggregate_by(
        cv_predictions,
        ["run_id", "trial", "fold"],
        {
            "n_rows": "count(*)",
            "rmse": f"IF(count_if({_IS_VALID_PREDICTION}) = count(*), {METRICS['rmse']}, NULL)",
        },
    )
    return aggregate_by(
        fold_scores,
        ["run_id", "trial"],
        {
            "n_folds": "int(count(*))",
            "n_rows": "sum(n_rows)",
            "score": "IF(count(rmse) = count(*), avg(rmse), NULL)",
        },
    )


def select_best_trials(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's lowest-scoring trial with its logged family and parameters. Ties go to the earliest trial."""
    best_trials = aggregate_by(
        scores.filter("score IS NOT NULL"),
        ["run_id"],
        {
            "best": "min(struct(round(score, 9) AS rounded, trial, score))",
            "n_scored": "count(*)",
        },
    )
    joined_df = runs.join(best_trials, "run_id").selectExpr(
        "run_id",
        SERIES_COL,
        "best",
        "n_scored",
        "get(filter(trials, entry -> entry.trial = best.trial), 0) AS entry",
    )
    return joined_df.selectExpr(
        "run_id",
        SERIES_COL,
        "best.trial",
        "best.score",
        "n_scored",
        "entry.model_family",
        "entry.params",
    )


def current_runs(runs: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the most recently finished run for each series."""
    finished_runs = runs.filter("ended_at IS NOT NULL").select(
        SERIES_COL, "ended_at", "run_id"
    )
    return get_latest_rows(finished_runs, order=["ended_at", "run_id"]).drop("ended_at")


def join_forecasts_to_actuals(runs: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Left join each logged forecast to the actual change, which is null if the month has no valid price."""
    forecasts = runs.filter(
        f"prediction_month IS NOT NULL AND {is_finite('predicted_change')}"
    )
    actuals = monthly_df.filter(
        f"spot_close IS NOT NULL AND {is_finite(TARGET)}"
    ).selectExpr(
        SERIES_COL,
        f"{month_label(DATE_COL)} AS prediction_month",
        f"{TARGET} AS actual_change",
    )
    return forecasts.join(actuals, [SERIES_COL, "prediction_month"], "left").selectExpr(
        "run_id",
        SERIES_COL,
        "prediction_month",
        "predicted_change",
        "actual_change",
        "predicted_change - actual_change AS forecast_error",
    )
