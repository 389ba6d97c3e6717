"""Append-only log of alert state changes, driven by event time rather than the wall clock.

A sample may take up to ``late_after_s`` to arrive, so everything older than the latest arrival minus that delay (the
horizon) is final. The spans of each newly finalized period are merged into intervals within one-hour slots, in
parallel. A slot's interior intervals are complete alerts and are written immediately. Only its first and last interval
go to the stateful operator, so each alert key sends it at most two rows per hour, regardless of the sampling rate. The
state holds the key's single open alert, and an event-time timeout fires or ends it if samples stop arriving. Unchanged
alerts cause no writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidecast.functions.clock import MICROS_PER_SECOND
from tidecast.functions.sql import null_safe_join, create_local_df
from tidecast.operators import alerts
from tidecast.operators.alerts import ALERT_KEY
from tidecast.schemas import SERIES_COL, to_ddl
from tidecast.session import run_concurrently, materialize, shuffle_partitions
from tidecast.sources import catalog
from tidecast.sources.filesystem import Folder
from tidecast.sources.table import Warehouse
from tidecast.streaming import runner
from tidecast.streaming.alerts import LATE_AFTER_S, is_late_expr

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_MILLI = 1000


class _AlertState(NamedTuple):
    """An alert interval in epoch microseconds. State changes before ``untold_from`` are already logged."""

    since: int
    due: int
    until: int
    untold_from: int

    def changes(self) -> list[int]:
        """Return the timestamps of the state changes that have not been logged yet."""
        timestamps = (
            [self.since, min(self.due, self.until), self.until]
            if self.since < self.until
            else []
        )
        return [ts for ts in timestamps if ts >= self.untold_from]


_STATE_SCHEMA = dict.fromkeys(_AlertState._fields, "bigint")
_GROUP_KEY_SCHEMA = {
    "alert_name": "string",
    SERIES_COL: "bigint",
    "feature_name": "string",
}
_INTERVAL_SCHEMA = _GROUP_KEY_SCHEMA | _STATE_SCHEMA | {"horizon": "bigint"}


def _update_alert_state(
    track: tuple, edges: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge the slots' edge intervals with the key's open alert and yield the alerts that changed state."""
    horizon, intervals = state.getCurrentWatermarkMs() * _MICROS_PER_MILLI, set()
    for pdf in edges:
        intervals.update(
            map(_AlertState, *(pdf[name].tolist() for name in _STATE_SCHEMA))
        )
        horizon = max([horizon, *pdf["horizon"].tolist()])
    merged = [_AlertState(*state.get)] if state.exists else []
    for interval in sorted(intervals):
        if merged and interval.since <= merged[-1].until:
            merged[-1] = merged[-1]._replace(until=interval.until)
        else:
            merged.append(interval)

    latest_alert = merged[-1]._replace(untold_from=horizon)
    if upcoming_changes := latest_alert.changes():
        state.update(tuple(latest_alert))
        state.setTimeoutTimestamp(min(upcoming_changes) // _MICROS_PER_MILLI)
    elif state.exists:
        state.remove()
    if changed := [
        alert for alert in merged if min(alert.changes(), default=horizon) < horizon
    ]:
        yield pd.DataFrame(
            [(*track, *alert, horizon) for alert in changed],
            columns=list(_INTERVAL_SCHEMA),
        )


def _write_alert_events(warehouse: Warehouse, intervals: DataFrame) -> None:
    unlogged_filter = (
        "unix_micros(changed_at) >= untold_from AND unix_micros(changed_at) < horizon"
    )
    warehouse[catalog.ALERT_EVENTS].insert_new(
        alerts.derive_state_changes(intervals).where(unlogged_filter)
    )


def _slot_edges_path(warehouse: Warehouse) -> str:
    return f"{warehouse.path}/slot_edges"


def _format_hour(epoch_micros: int) -> str:
    return f"{_EPOCH + timedelta(microseconds=epoch_micros):%Y-%m-%d %H}"


def _finalize_period(
    warehouse: Warehouse, rules: DataFrame, start: int, horizon: int
) -> None:
    """Log a period's interior alerts and write its slot edges. Advance the horizon only after both succeed."""
    history_table = warehouse[catalog.PUNCTUAL_SAMPLES]
    (max_window_s,) = rules.selectExpr("greatest(max(window_s), 0)").first()
    lookback_start = start - max_window_s * MICROS_PER_SECOND
    samples = history_table.read(
        history_table.partitions(_format_hour(lookback_start), _format_hour(horizon))
    ).where(
        f"sampled_at >= timestamp_micros({lookback_start}) AND sampled_at < timestamp_micros({horizon})"
    )
    slots = alerts.merge_spans_per_slot(
        alerts.compute_breach_spans(samples, rules).where(f"since >= {start}")
    )
    intervals = materialize(
        slots.selectExpr("*", "since AS untold_from", f"{horizon}L AS horizon")
    )
    # A zero-length sentinel interval advances the watermark even if the period has no samples.
    sentinel = create_local_df(
        warehouse.spark, _INTERVAL_SCHEMA, [("", 0, "", 0, 0, 0, 0, horizon)]
    )
    edges = intervals.where("at_edge").select(*_INTERVAL_SCHEMA).union(sentinel)
    run_concurrently(
        warehouse.spark,
        [
            lambda: _write_alert_events(warehouse, intervals.where("NOT at_edge")),
            lambda: edges.write.parquet(_slot_edges_path(warehouse), mode="append"),
        ],
    )
    table = warehouse[catalog.ALERT_HORIZON]
    table.replace_partitions(
        table.partitions(),
        sentinel.selectExpr("timestamp_micros(horizon) AS settled_before"),
    )


def _get_periods_folder(warehouse: Warehouse) -> Folder:
    """Return the write-ahead log mapping each period's start to its end, so that a retry produces the same edges."""
    return Folder(warehouse.spark, f"{warehouse.path}/slot_periods")


def _finalize_pending_period(warehouse: Warehouse, rules: DataFrame) -> int:
    """Finalize the in-progress period, if any, and return the horizon before which all events are final."""
    (start,) = (
        warehouse[catalog.ALERT_HORIZON]
        .read()
        .selectExpr("nvl(max(unix_micros(settled_before)), 0)")
        .first()
    )
    if not _get_periods_folder(warehouse).has(str(start)):
        return start
    horizon = int(_get_periods_folder(warehouse).read_text(str(start)))
    _finalize_period(warehouse, rules, start, horizon)
    return horizon


def _advance_horizon(
    warehouse: Warehouse,
    rules: DataFrame,
    start: int,
    horizon: int,
    state_partitions: int | None,
) -> None:
    """Log events before ``horizon``. The stateful query runs between writes, so it never reads a partial period."""
    horizon -= horizon % _MICROS_PER_MILLI
    if horizon > start:
        _get_periods_folder(warehouse).publish_text(str(start), str(horizon))
        _finalize_period(warehouse, rules, start, horizon)
    elif not start:
        return
    edges = warehouse.spark.readStream.schema(to_ddl(_INTERVAL_SCHEMA)).parquet(
        _slot_edges_path(warehouse)
    )
    watermarked = edges.selectExpr(
        "*", "timestamp_micros(horizon) AS settled"
    ).withWatermark("settled", "0 seconds")
    changed = watermarked.groupBy(*ALERT_KEY).applyInPandasWithState(
        _update_alert_state,
        to_ddl(_INTERVAL_SCHEMA),
        to_ddl(_STATE_SCHEMA),
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    with shuffle_partitions(warehouse.spark, state_partitions):
        query = runner.start(
            warehouse,
            "alert_tracks",
            changed,
            lambda batch: _write_alert_events(warehouse, batch),
            None,
            output_mode="append",
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def settle(
    warehouse: Warehouse,
    rules: DataFrame,
    end_time: datetime,
    state_partitions: int | None = None,
) -> None:
    """Finalize the log through ``end_time`` once no more samples are expected up to then, e.g. after a replay."""
    horizon = (end_time - _EPOCH) // timedelta(microseconds=1) + _MICROS_PER_MILLI
    _advance_horizon(
        warehouse,
        rules,
        _finalize_pending_period(warehouse, rules),
        horizon,
        state_partitions,
    )


def start_alert_events_stream(
    warehouse: Warehouse,
    samples: DataFrame,
    rules: DataFrame,
    every: str | None = None,
    late_after_s: int = LATE_AFTER_S,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that logs when alerts become pending, fire and end, ``late_after_s`` behind the latest arrival.

    Files are expected in arrival order. New samples for an already finalized period go to the late samples table.
    The state store uses ``state_partitions`` partitions, defaulting to the session's shuffle partition count.
    """
    history_table = warehouse[catalog.PUNCTUAL_SAMPLES]
    late_table = warehouse[catalog.LATE_SAMPLES]

    def process_batch(batch: DataFrame) -> None:
        start = _finalize_pending_period(warehouse, rules)
        incoming = materialize(batch.distinct())
        is_late = is_late_expr(late_after_s)
        is_stale = f"NOT {is_late} AND unix_micros(sampled_at) < {start}"
        latest_arrival, n_stale = incoming.selectExpr(
            "max(unix_micros(received_at))", f"count_if({is_stale})"
        ).first()
        late = incoming.where(is_late)
        if n_stale:
            stale = incoming.where(is_stale)
            existing = history_table.read(history_table.partitions_of(stale)).hint(
                "merge"
            )
            late = late.union(
                null_safe_join(stale, existing, history_table.spec.keys, "anti")
            )
        on_time = incoming.where(f"NOT ({is_late} OR {is_stale})")
        run_concurrently(
            warehouse.spark,
            [
                lambda: history_table.insert_new(on_time),
                lambda: late_table.insert_new(late),
            ],
        )
        _advance_horizon(
            warehouse,
            rules,
            start,
            (latest_arrival or 0) - late_after_s * MICROS_PER_SECOND,
            state_partitions,
        )

    return runner.start(
        warehouse, catalog.ALERT_EVENTS.name, samples, process_batch, every
    )
