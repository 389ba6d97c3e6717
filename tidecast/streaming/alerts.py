"""Evaluate alert rules on a stream of metric samples and maintain the table of pending, firing and ended alerts.

A sample cannot affect anything before its timestamp, so only the gauges in a batch are recomputed, from the batch's
earliest sample onwards. This uses the same operators as a full replay, seeded with the alerts active at that time.
Samples over an hour late go to a separate table, which bounds the recomputed range. The result is independent of
arrival order and batch boundaries. Open alerts are sharded by series, and a batch rewrites only the affected shards.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.clock import utc_hour
from tidecast.functions.sql import with_columns, null_safe_join
from tidecast.operators import alerts
from tidecast.operators.alerts import ALERT_KEY, seconds_to_micros
from tidecast.schemas import SERIES_COL
from tidecast.session import broadcast_if_small, run_concurrently, materialize
from tidecast.sources import catalog
from tidecast.sources.table import Warehouse
from tidecast.streaming import runner

LATE_AFTER_S = 3600

_SAMPLE_GROUP_KEY = (SERIES_COL, "feature_name")


def is_late_expr(late_after_s: int) -> str:
    return f"unix_micros(received_at) - unix_micros(sampled_at) > {seconds_to_micros(late_after_s)}"


def _recompute_alerts(
    existing: DataFrame, samples: DataFrame, rules: DataFrame, start_micros: int
) -> DataFrame:
    """Return the ``existing`` alerts with everything from ``start_micros`` onwards recomputed from ``samples``."""
    start_expr = f"timestamp_micros({start_micros})"
    # Treat an active alert as a single breach span until the first sample in the recomputed range supersedes it.
    active_spans = existing.filter(
        f"pending_at < {start_expr} AND {start_expr} <= holds_until"
    ).selectExpr(
        *ALERT_KEY,
        "int(unix_seconds(due_at) - unix_seconds(pending_at)) AS for_s",
        "unix_micros(pending_at) AS since",
        "unix_micros(holds_until) AS until",
    )
    new_spans = alerts.compute_breach_spans(samples, rules).filter(
        f"since >= {start_micros}"
    )
    recomputed = alerts.merge_spans_into_episodes(
        new_spans.unionByName(active_spans, allowMissingColumns=True)
    )
    return existing.filter(f"holds_until < {start_expr}").unionByName(
        recomputed, allowMissingColumns=True
    )


def evaluate_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    rules: DataFrame,
    now: datetime,
    late_after_s: int,
) -> None:
    """Write a batch's on-time and late samples to separate tables, then update the alert table."""
    history_table = warehouse[catalog.PUNCTUAL_SAMPLES]
    alerts_table = warehouse[catalog.ALERTS]
    samples = materialize(batch.distinct())
    on_time = samples.filter(f"NOT {is_late_expr(late_after_s)}")
    run_concurrently(
        warehouse.spark,
        [
            lambda: history_table.insert_new(on_time),
            lambda: warehouse[catalog.LATE_SAMPLES].insert_new(
                samples.filter(is_late_expr(late_after_s))
            ),
        ],
    )

    (max_window_s,) = rules.selectExpr("greatest(max(window_s), 0)").first()
    start_micros, lookback_start, first_hour = on_time.selectExpr(
        "min(unix_micros(sampled_at)) AS restart",
        f"restart - {seconds_to_micros(max_window_s)} AS needed_from",
        utc_hour("timestamp_micros(needed_from)"),
    ).first()
    if start_micros is None:
        advance_clock(warehouse, now)
        return
    recent = history_table.read(history_table.partitions(first_hour)).filter(
        f"sampled_at >= timestamp_micros({lookback_start})"
    )
    gauge_keys = materialize(on_time.select(*_SAMPLE_GROUP_KEY).distinct())
    lookup_keys = broadcast_if_small(gauge_keys)

    def update_alerts(existing: DataFrame) -> DataFrame:
        affected, unaffected = (
            null_safe_join(existing, lookup_keys, _SAMPLE_GROUP_KEY, how)
            for how in ("semi", "anti")
        )
        recomputed = _recompute_alerts(
            affected,
            null_safe_join(recent, lookup_keys, _SAMPLE_GROUP_KEY, "semi"),
            rules,
            start_micros,
        )
        return alerts.add_alert_state(
            unaffected.unionByName(recomputed, allowMissingColumns=True), now
        )

    ended_partitions = [
        name
        for name in alerts_table.partitions(first_hour)
        if not name.startswith(catalog.OPEN_ALERTS_PREFIX)
    ]
    shards = alerts_table.partitions_of(
        with_columns(gauge_keys, {"ended_at": "timestamp(NULL)"})
    )
    alerts_table.rewrite([*ended_partitions, *shards], update_alerts)
    advance_clock(warehouse, now, current=shards)


def advance_clock(
    warehouse: Warehouse, now: datetime, current: Collection[str] = ()
) -> None:
    """Update alert states to ``now`` without new samples: fire due alerts and end those of inactive series.

    Only shards with a state change are rewritten. Shards in ``current`` are already up to date and are not read.
    """
    table = warehouse[catalog.ALERTS]
    shards = set(table.partitions(catalog.OPEN_ALERTS_PREFIX)) - set(current)
    if not shards:
        return
    updated = alerts.add_alert_state(
        table.read(shards).selectExpr("*", "struct(*) AS stored"), now
    )
    if changed_shards := table.partitions_of(
        updated.filter("NOT alert_state <=> stored.alert_state").select("stored.*")
    ):
        table.rewrite(
            changed_shards, lambda existing: alerts.add_alert_state(existing, now)
        )


def start_alerts_stream(
    warehouse: Warehouse,
    samples: DataFrame,
    rules: DataFrame,
    now: Callable[[], datetime],
    every: str | None = None,
    late_after_s: int = LATE_AFTER_S,
) -> StreamingQuery:
    """Evaluate ``rules`` on a stream of samples. Alert states are as of ``now``, which is called on every trigger."""

    def process_batch(batch: DataFrame) -> None:
        evaluate_batch(warehouse, batch, rules, now(), late_after_s)

    return runner.start(
        warehouse,
        catalog.ALERTS.name,
        samples,
        process_batch,
        every,
        lambda: advance_clock(warehouse, now()),
    )
