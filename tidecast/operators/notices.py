"""Build messages for fired alerts and schedule their notifications. This module does not send them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tidecast.functions.numeric import format_two_decimals
from tidecast.functions.sql import literal, over, aggregate_by
from tidecast.operators.alerts import ALERT_KEY, seconds_to_micros, add_time_blocks
from tidecast.operators.running import sessionize_spans
from tidecast.schemas import SERIES_COL

_GROUP_KEY = ("alert_name", SERIES_COL)
_INCIDENT_KEY = (*_GROUP_KEY, "stretch_start")
_SUBJECT_SQL = f"concat(alert_name, ' on ', coalesce(concat('series ', {SERIES_COL}), 'all series'))"
_THRESHOLD_TEXT_SQL = "concat(IF(comparison = '<', 'below ', 'above '), threshold)"


@dataclass(frozen=True)
class NotificationPolicy:
    """Notification timing in seconds: the initial delay, the incident check interval and the repeat interval."""

    first_wait_s: int = 30
    interval_s: int = 180
    repeat_s: int = 20 * 24 * 3600


def build_status_messages(fired_alerts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Build a title and message for each alert episode's firing event and, if it has ended, its resolved event."""
    events_df = fired_alerts_df.selectExpr(
        *ALERT_KEY,
        f"{format_two_decimals('fired_level')} AS value_text",
        "stack(2, 'firing', fired_at, 'resolved', resolved_at) AS (status, event_at)",
    )
    message_expr = f"""concat(
        '[', status, '] ', {_SUBJECT_SQL}, coalesce(concat(', feature ', feature_name), ''), ': ',
        metric, ' was ', value_text, ' when the alert fired, ', {_THRESHOLD_TEXT_SQL}, '.')"""
    enriched_df = events_df.filter("event_at IS NOT NULL").join(rules_df, "alert_name")
    return enriched_df.selectExpr(
        *ALERT_KEY,
        "status",
        "event_at",
        "severity",
        "headline AS title",
        "value_text",
        f"{message_expr} AS message",
    )


def get_due_notifications(
    fired_alerts_df: DataFrame,
    cutoff: datetime,
    policy: NotificationPolicy = NotificationPolicy(),
) -> DataFrame:
    """Return each incident's first, changed, repeat and resolved notifications, up to and including ``cutoff``.

    An incident is a continuous period in which a rule fires for at least one feature of a series. Incidents are
    checked at a fixed interval, but the checks are never enumerated: an episode only affects the first check after
    it fires and the first check after it resolves, and repeat notifications are generated between those changes.
    """
    cutoff_micros = f"unix_micros({literal(cutoff)})"
    interval_micros = seconds_to_micros(policy.interval_s)
    first_check_micros = f"(stretch_start + {seconds_to_micros(policy.first_wait_s)})"

    def next_check_index(time_col: str) -> str:
        return f"greatest(0, ({time_col} - {first_check_micros} + {interval_micros} - 1) div {interval_micros})"

    # Sessionize episodes into incidents. Each episode emits a +1 delta when it fires and a -1 delta when it resolves.
    spans_df = fired_alerts_df.selectExpr(
        *ALERT_KEY,
        "unix_micros(fired_at) AS since",
        f"coalesce(unix_micros(resolved_at), {cutoff_micros} + 1) AS until",
    )
    keyed_spans_df = add_time_blocks(spans_df).selectExpr(
        "*", f"struct({', '.join(_GROUP_KEY)}) AS subject"
    )
    deltas_df = sessionize_spans(keyed_spans_df, ["subject"]).selectExpr(
        *_INCIDENT_KEY,
        "feature_name",
        f"stack(2, {next_check_index('since')}, 1, {next_check_index('until')}, -1) AS (look, move)",
    )
    observed_deltas_df = deltas_df.filter(
        f"{first_check_micros} + look * {interval_micros} <= {cutoff_micros}"
    )

    # Ignore features that flap between two checks, since their deltas cancel out.
    net_deltas_df = aggregate_by(
        observed_deltas_df,
        [*_INCIDENT_KEY, "look", "feature_name"],
        {"move": "sum(move)"},
    ).filter("move != 0")
    changes_df = aggregate_by(
        net_deltas_df, [*_INCIDENT_KEY, "look"], {"move": "sum(move)"}
    ).selectExpr(
        *_INCIDENT_KEY,
        "look",
        f"int(sum(move) {over(_INCIDENT_KEY, 'look')}) AS n_firing",
        f"coalesce(lead(look) {over(_INCIDENT_KEY, 'look')} - 1, ({cutoff_micros} - {first_check_micros}) div {interval_micros}) AS quiet_until",
    )

    # Emit one notification per change, then repeat it until the next change while any alert is still firing.
    checks_per_repeat = math.ceil(policy.repeat_s / policy.interval_s)
    due_df = changes_df.selectExpr(
        "*",
        f"explode(sequence(look, IF(n_firing = 0, look, quiet_until), {checks_per_repeat})) AS due",
    )
    return due_df.selectExpr(
        *_GROUP_KEY,
        "timestamp_micros(stretch_start) AS incident_start",
        f"timestamp_micros({first_check_micros} + due * {interval_micros}) AS notice_at",
        """CASE
            WHEN due > look THEN 'repeat'
            WHEN due = 0 THEN 'first'
            WHEN n_firing = 0 THEN 'resolved'
            ELSE 'changed' END AS kind""",
        "n_firing",
    )


def add_notification_text(
    notifications_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Add ``severity``, ``title`` and ``message`` columns to each notification."""
    state_expr = f"IF(n_firing = 0, concat('no longer ', {_THRESHOLD_TEXT_SQL}), concat({_THRESHOLD_TEXT_SQL}, ' in ', n_firing, ' alert(s)'))"
    message_expr = f"concat('[', kind, '] ', {_SUBJECT_SQL}, ': ', metric, ' is ', {state_expr}, '.')"
    return notifications_df.join(rules_df, "alert_name").selectExpr(
        *notifications_df.columns,
        "severity",
        "headline AS title",
        f"{message_expr} AS message",
    )
