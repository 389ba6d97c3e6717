"""Streaming ingestion of snapshot files and the API responses they are built from."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.clock import to_local_time
from tidecast.functions.sql import literal
from tidecast.operators import polls, snapshots
from tidecast.plans import snapshot_load
from tidecast.schemas import DATE_COL, FILE_KEY, POLL_KEY
from tidecast.session import materialize, shuffle_partitions, repartition_if_few_splits
from tidecast.sources import catalog
from tidecast.sources.table import Warehouse
from tidecast.streaming import runner

CLOSE_AFTER = "10 minutes"


def start_gauges_stream(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts four gauges per series from its latest snapshot.

    The state store holds one row per series and uses ``state_partitions`` partitions, defaulting to the session's
    shuffle partition count.
    """
    latest_readings = snapshots.get_latest_readings(
        files, list(snapshots.GAUGE_SOURCES.values())
    )
    table = warehouse[catalog.MARKET_GAUGES]
    with shuffle_partitions(warehouse.spark, state_partitions):
        return runner.start(
            warehouse,
            table.spec.name,
            snapshots.market_gauges(latest_readings),
            table.upsert,
            every,
        )


def publish_completed_days(warehouse: Warehouse, today: date) -> None:
    """Publish the deferred daily means for days that have since ended, even if no further files arrive."""
    means_table = warehouse[catalog.SNAPSHOT_MEANS]
    completed_days = [
        day
        for day in warehouse[catalog.READINGS].partitions()
        if day < today.isoformat()
    ]
    if not completed_days:
        return
    last_published = (
        means_table.read(means_table.partitions()[-1:])
        .selectExpr(f"string(max({DATE_COL}))")
        .first()[0]
        or ""
    )
    unpublished_days = [day for day in completed_days if day > last_published]
    if unpublished_days:
        means_table.upsert(snapshot_load.stored_means(warehouse, unpublished_days))


def start_closed_days_stream(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    watermark_delay: str = CLOSE_AFTER,
) -> StreamingQuery:
    """Start a stream that marks a day as closed once event time passes its end by ``watermark_delay``.

    The system clock is not used. A snapshot's event time is capped at its arrival time, so a bad timestamp cannot
    close days that are still open. The state store holds one count per open day.
    """
    valid = snapshots.select_valid_records(
        snapshots.decode(files, ["local_time"]), ["landed_at", "local_time"]
    )
    event_time_expr = f"least(to_timestamp_ntz(replace(local_time, '/', '-')), {to_local_time('landed_at')})"
    # Windows are aligned to UTC, so treat the collector's local time as UTC.
    event_times = valid.selectExpr(
        f"timestamp_seconds(timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', {event_time_expr})) AS taken"
    )
    daily_counts = (
        event_times.withWatermark("taken", watermark_delay)
        .groupBy(window("taken", "1 day"))
        .count()
    )
    date_expr = (
        f"date_from_unix_date(int(unix_seconds(window.start) div 86400)) AS {DATE_COL}"
    )
    table = warehouse[catalog.CLOSED_DAYS]
    closed_days = daily_counts.selectExpr(date_expr, "count AS n_punctual")
    return runner.start(
        warehouse,
        table.spec.name,
        closed_days,
        table.upsert,
        every,
        output_mode="append",
    )


def first_open_day(warehouse: Warehouse) -> date:
    """Return the day after the last one closed by ``start_closed_days_stream``."""
    return (
        warehouse[catalog.CLOSED_DAYS]
        .read()
        .selectExpr(f"max({DATE_COL}) + 1")
        .first()[0]
        or date.min
    )


def start_daily_means_stream(
    warehouse: Warehouse,
    files: DataFrame,
    today: Callable[[], date],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts daily means for days before ``today``, handling late and duplicate files.

    ``today`` may use the system clock or ``first_open_day``. Files behind the watermark still count towards their
    day's totals.
    """

    def process_batch(batch: DataFrame) -> None:
        open_day = today()
        publish_completed_days(warehouse, open_day)
        decoded = materialize(
            snapshots.decode(repartition_if_few_splits(batch, FILE_KEY)).distinct()
        )
        means = snapshot_load.store_decoded(warehouse, decoded)
        warehouse[catalog.SNAPSHOT_MEANS].upsert(
            means.filter(f"{DATE_COL} < {literal(open_day)}")
        )

    def on_idle() -> None:
        publish_completed_days(warehouse, today())

    return runner.start(
        warehouse, catalog.SNAPSHOT_MEANS.name, files, process_batch, every, on_idle
    )


def start_polls_stream(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one snapshot per poll. Responses may span batches, repeat or arrive out of order."""
    responses_table = warehouse[catalog.POLL_ANSWERS]
    snapshots_table = warehouse[catalog.POLL_SNAPSHOTS]

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(
            polls.poll_answers(repartition_if_few_splits(batch, POLL_KEY))
        )
        partitions = responses_table.partitions_of(incoming)
        responses_table.rewrite(
            partitions,
            lambda existing: polls.latest_answers(existing.unionByName(incoming)),
        )
        snapshots_table.upsert(
            polls.assemble(
                responses_table.read(partitions).join(incoming, list(POLL_KEY), "semi")
            )
        )

    return runner.start(
        warehouse, snapshots_table.spec.name, responses, process_batch, every
    )
