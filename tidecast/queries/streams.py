"""Queries that run a stream until all available input is processed, then return its output table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.periods import get_refresh_range
from tidecast.operators.alerts import rebuild_alerts_from_changes
from tidecast.plans.refresh import import_history
from tidecast.queries.defaults import AS_OF, CUT_OFF
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse
from tidecast.streaming.alert_events import start_alert_events_stream, settle
from tidecast.streaming.alerts import start_alerts_stream
from tidecast.streaming.prices import start_bars_stream
from tidecast.streaming.snapshots import (
    first_open_day,
    start_closed_days_stream,
    start_daily_means_stream,
    start_gauges_stream,
    start_polls_stream,
)


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four market gauges per series, taken from its latest snapshot file."""
    warehouse = Warehouse.scratch(spark)
    start_gauges_stream(
        warehouse, InputReader(spark, data_dir).stream("snapshot_files")
    ).awaitTermination()
    return warehouse[catalog.MARKET_GAUGES].read()


def stream_daily_mean(
    spark: SparkSession, data_dir: str, today: date | None = AS_OF
) -> DataFrame:
    """Compute daily market means for days before ``today`` or, if it is None, for days closed by later snapshots."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    if today is None:
        start_closed_days_stream(
            warehouse, inputs.stream("snapshot_files")
        ).awaitTermination()
        today = first_open_day(warehouse)
    start_daily_means_stream(
        warehouse, inputs.stream("snapshot_files"), lambda: today
    ).awaitTermination()
    return warehouse[catalog.SNAPSHOT_MEANS].read().drop("n_late")


def stream_snapshot_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed snapshot per poll from the stream of API responses."""
    warehouse = Warehouse.scratch(spark)
    start_polls_stream(
        warehouse, InputReader(spark, data_dir).stream("api_responses")
    ).awaitTermination()
    return warehouse[catalog.POLL_SNAPSHOTS].read()


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Upsert the latest version of each incoming bar into the price table, and read it back.

    The table is partitioned by day from last month onward, where bars still arrive, and by month before that.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark, fine_partitions=get_refresh_range(today).start)
    import_history(inputs, warehouse, [catalog.PRICES])
    start_bars_stream(warehouse, inputs.stream("price_bars")).awaitTermination()
    return warehouse[catalog.PRICES].read()


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = CUT_OFF,
    from_log: bool = False,
) -> DataFrame:
    """Return all alerts started by ``cut_off``: pending, firing, resolved, or cleared without firing.

    Alerts are read from the live alert table by default. If ``from_log`` is set, they are rebuilt from the
    finalised state changes logged by the stateful stream.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    samples_df = inputs.stream("metric_samples")
    rules_df = inputs.read("alert_rules")
    if from_log:
        start_alert_events_stream(warehouse, samples_df, rules_df).awaitTermination()
        settle(warehouse, rules_df, cut_off)
        return rebuild_alerts_from_changes(
            warehouse[catalog.ALERT_EVENTS].read(), cut_off
        )
    start_alerts_stream(
        warehouse, samples_df, rules_df, lambda: cut_off
    ).awaitTermination()
    return (
        warehouse[catalog.ALERTS]
        .read()
        .filter("alert_state IS NOT NULL")
        .drop("due_at", "holds_until")
    )
