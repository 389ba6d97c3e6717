"""Notification job: evaluate metric samples and write notifications to an outbox for external delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidecast.operators.alerts import find_fired_episodes
from tidecast.operators.notices import (
    NotificationPolicy,
    get_due_notifications,
    add_notification_text,
)
from tidecast.operators.publications import to_alert_samples
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.table import Warehouse


def read_published_samples(warehouse: Warehouse) -> DataFrame:
    """Read all gauges published by training runs as metric samples for the alert rules."""
    return to_alert_samples(
        warehouse[catalog.METRIC_HISTORY].read(), warehouse[catalog.PUBLICATIONS].read()
    )


def enqueue_due_notifications(
    warehouse: Warehouse,
    samples_df: DataFrame,
    rules_df: DataFrame,
    cut_off: datetime,
    policy: NotificationPolicy = NotificationPolicy(),
) -> None:
    """Evaluate the alert rules and insert notifications due by ``cut_off`` that are not already in the outbox."""
    episodes_df = materialize(
        find_fired_episodes(samples_df, rules_df, cut_off).drop(
            "pending_at", "fired_level"
        )
    )
    warehouse[catalog.OUTBOX].insert_new(
        add_notification_text(
            get_due_notifications(episodes_df, cut_off, policy), rules_df
        )
    )
