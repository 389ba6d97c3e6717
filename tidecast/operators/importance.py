"""Average and rank feature importances, and select the top features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidecast.functions.numeric import finite_or_null
from tidecast.functions.sql import literal, over, aggregate_by
from tidecast.schemas import SERIES_COL

NUM_SELECTED_FEATURES = 20
MIN_IMPORTANCE = 0.001
NUM_MONITORED_FEATURES = 5
# Importances that are equal when rounded to this many decimals are treated as ties.
IMPORTANCE_DECIMALS = 12

RUN_KEY = ("run_id", SERIES_COL)


def average_run_importances(runs: DataFrame) -> DataFrame:
    """Average each run's feature importances across ensemble members. Missing or non-finite values count as 0."""
    valid_df = runs.selectExpr(
        *RUN_KEY,
        "filter(importances, entry -> entry.bag_member IS NOT NULL AND entry.feature IS NOT NULL) AS entries",
    )
    with_member_counts = valid_df.selectExpr(
        "*", "size(array_distinct(entries.bag_member)) AS n_members"
    )
    exploded_df = with_member_counts.selectExpr(
        *RUN_KEY, "n_members", "inline(entries)"
    )
    mean_expr = f"coalesce(sum({finite_or_null('importance')}), 0D) / n_members"
    return aggregate_by(
        exploded_df, [*RUN_KEY, "feature", "n_members"], {"importance": mean_expr}
    )


def rank_features(
    importances: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    top_k: int = NUM_SELECTED_FEATURES,
    threshold: float = MIN_IMPORTANCE,
) -> DataFrame:
    """Rank one model's features per key, breaking ties by name, and add ``selected`` and ``monitored`` flags."""
    rank_window = over(keys, f"round(importance, {IMPORTANCE_DECIMALS}) DESC, feature")
    return importances.selectExpr(
        "*", f"row_number() {rank_window} AS importance_rank"
    ).selectExpr(
        "*",
        f"importance_rank <= {top_k} AND importance >= {literal(threshold)} AS selected",
        f"importance_rank <= {NUM_MONITORED_FEATURES} AS monitored",
    )


def select_top_features(runs: DataFrame) -> DataFrame:
    """Return the features that each run selects for training or monitors for drift."""
    ranked_df = rank_features(average_run_importances(runs))
    return ranked_df.filter(
        f"importance_rank <= {NUM_SELECTED_FEATURES} AND (selected OR monitored)"
    )
