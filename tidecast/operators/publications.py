"""Track the gauges published by training runs.

A publication is a ``run_id`` and ``series_id`` with a ``published_at`` timestamp. Each gauge value is valid until
the series' next publication, even if that publication does not include the gauge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidecast.functions.sql import with_columns, null_safe_join, aggregate_by
from tidecast.operators.alerts import BLOCK_SECONDS, LEVEL_DECIMALS
from tidecast.operators.importance import RUN_KEY
from tidecast.operators.running import add_running_aggregates
from tidecast.schemas import SERIES_COL


def deduplicate_publications(publications_df: DataFrame) -> DataFrame:
    """Keep the publication with the highest ``run_id`` for each series and timestamp."""
    return aggregate_by(
        publications_df, [SERIES_COL, "published_at"], {"run_id": "max(run_id)"}
    )


def from_finished_runs(runs_df: DataFrame) -> DataFrame:
    """Build publications from finished ``training_runs`` rows, using ``ended_at`` as the publication time."""
    return deduplicate_publications(
        runs_df.filter("ended_at IS NOT NULL").withColumnRenamed(
            "ended_at", "published_at"
        )
    )


def to_alert_samples(history_df: DataFrame, publications_df: DataFrame) -> DataFrame:
    """Convert metric history to alert rule samples, with ``superseded_at`` set to the next publication time."""
    reverse_order_exprs = {
        "age": "-unix_micros(published_at)",
        "block": f"-unix_seconds(published_at) div {BLOCK_SECONDS}",
    }
    next_publication_agg = {"superseded_at": ("last", "published_at")}
    validity_df = add_running_aggregates(
        with_columns(deduplicate_publications(publications_df), reverse_order_exprs),
        [SERIES_COL],
        ["age"],
        next_publication_agg,
        include_current=False,
    )
    return null_safe_join(
        history_df, validity_df.select(*RUN_KEY, "superseded_at"), RUN_KEY
    ).selectExpr(
        SERIES_COL,
        "metric",
        "feature_name",
        "published_at AS sampled_at",
        f"round(watched_value, {LEVEL_DECIMALS}) AS metric_value",
        "superseded_at",
    )


def add_publishing_run_id(
    notifications_df: DataFrame, publications_df: DataFrame
) -> DataFrame:
    """Add the ``run_id`` of the series' latest publication at or before each notification (an as-of join)."""
    events_df = notifications_df.unionByName(
        deduplicate_publications(publications_df), allowMissingColumns=True
    )
    timestamped_df = with_columns(
        events_df,
        {
            "happened_at": "coalesce(notice_at, published_at)",
            "is_notice": "notice_at IS NOT NULL",
        },
    )
    bucketed_df = with_columns(
        timestamped_df, {"block": f"unix_seconds(happened_at) div {BLOCK_SECONDS}"}
    )
    filled_df = add_running_aggregates(
        bucketed_df,
        [SERIES_COL],
        ["happened_at", "is_notice"],
        {"run_id": ("last", "run_id")},
    )
    return filled_df.filter("is_notice").select(*notifications_df.columns, "run_id")
