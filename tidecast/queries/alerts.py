"""Alerting queries for metric samples, training run results and prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import alerts, breakouts, notices, publications, snapshots
from tidecast.plans.notify import enqueue_due_notifications, read_published_samples
from tidecast.queries.defaults import CUT_OFF
from tidecast.queries.drift import (
    drift_of_all_runs,
    build_warehouse_with_published_runs,
)
from tidecast.schemas import DATE_COL
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputReader(spark, data_dir)
    return inputs.read("metric_samples"), inputs.read("alert_rules")


def threshold_alerts(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return recent metric samples that breach a simple threshold rule."""
    return alerts.find_threshold_breaches(
        *_read_samples_and_rules(spark, data_dir), cut_off
    )


def rolling_drift_alert(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Evaluate windowed rules, returning each recent sample's rolling mean and whether it breaches the rule."""
    return alerts.evaluate_window_rules(
        *_read_samples_and_rules(spark, data_dir), cut_off
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return the times at which each alert became pending, fired and resolved."""
    return alerts.find_fired_episodes(
        *_read_samples_and_rules(spark, data_dir), cut_off
    )


def alert_messages(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Build a title and message for every alert that fires or resolves."""
    samples_df, rules_df = _read_samples_and_rules(spark, data_dir)
    return notices.build_status_messages(
        alerts.find_fired_episodes(samples_df, rules_df, cut_off), rules_df
    )


def alert_digest(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Enqueue the initial, changed, repeated and resolved notifications that are due, and return the outbox."""
    warehouse = Warehouse.scratch(spark)
    enqueue_due_notifications(
        warehouse, *_read_samples_and_rules(spark, data_dir), cut_off
    )
    return warehouse[catalog.OUTBOX].read().drop("severity", "title", "message")


def training_alert_notices(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return notifications triggered by finished runs' gauges, each with the run that was current at the time."""
    warehouse = build_warehouse_with_published_runs(
        spark, data_dir, drift_of_all_runs(spark, data_dir)
    )
    rules_df = InputReader(spark, data_dir).read("alert_rules")
    enqueue_due_notifications(
        warehouse, materialize(read_published_samples(warehouse)), rules_df, cut_off
    )
    notifications_df = (
        warehouse[catalog.OUTBOX].read().drop("severity", "title", "message")
    )
    return publications.add_publishing_run_id(
        notifications_df, warehouse[catalog.PUBLICATIONS].read()
    )


def price_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an intraday price was above the high or below the low of the previous month or year."""
    inputs = InputReader(spark, data_dir)
    readings_df = snapshots.flatten(
        inputs.snapshot_files(), ["local_time", DATE_COL, "spot_price"]
    )
    return breakouts.find_breakouts(readings_df, inputs.read("price_history"))
