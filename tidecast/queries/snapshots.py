"""Queries on API responses and intraday snapshot files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions import clock
from tidecast.functions.sql import literal
from tidecast.operators import polls, snapshots
from tidecast.plans import collect, nightly, snapshot_load
from tidecast.queries.defaults import AS_OF, NIGHTLY_RUN_DATES
from tidecast.schemas import (
    DATE_COL,
    DAY_KEY,
    FILE_KEY,
    MARKET_MEASURES,
    POLL_KEY,
    SNAPSHOT_MEASURES,
)
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.table import Warehouse


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).snapshot_files()


def _read_snapshot_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).read("snapshot_files").drop("payload")


def _build_snapshot_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    collect.collect_snapshots(
        warehouse, inputs.api_responses(), inputs.read("snapshot_files")
    )
    return warehouse


def local_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll with its file date and its timestamp in the collector's time zone."""
    polls_df = (
        InputReader(spark, data_dir).read("api_responses").select(*POLL_KEY).distinct()
    )
    return polls.with_file_day(polls_df).selectExpr(
        "*", f"{clock.format_local_timestamp('polled_at')} AS local_time"
    )


def snapshot_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed snapshot per poll from the latest successful response of each of its six feeds."""
    return polls.assemble(
        polls.poll_answers(InputReader(spark, data_dir).api_responses())
    )


def snapshot_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each poll as a nested JSON snapshot by date and sequence number, and read the values back."""
    return collect.collected_readings(_build_snapshot_warehouse(spark, data_dir))


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the collector's stored documents, using the naming and format of the snapshot files the refresh loads."""
    return collect.collected_files(_build_snapshot_warehouse(spark, data_dir))


def snapshot_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parseable snapshot files and flatten them into typed columns."""
    return snapshots.flatten(_read_snapshot_files(spark, data_dir))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshot files with their raw payloads, and list them with the rejection reason."""
    quarantine_table = Warehouse.scratch(spark)[catalog.SNAPSHOT_QUARANTINE]
    quarantine_table.insert_new(
        snapshots.select_rejected_records(
            snapshots.decode(_read_snapshot_files(spark, data_dir), columns=())
        ).distinct()
    )
    return quarantine_table.read().selectExpr(
        *FILE_KEY, "landed_at", "reason", "length(payload) AS payload_chars"
    )


def closed_day_scan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the distinct snapshot files for days that have closed by ``as_of``."""
    return snapshots.filter_closed_files(
        _read_snapshot_listing(spark, data_dir), as_of
    ).distinct()


def consume_once(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 3, 4), date(2025, 3, 12), AS_OF),
) -> DataFrame:
    """Return which run delivers each closed file to the inbox. Runs occur at midnight in the collector's time zone."""
    warehouse = Warehouse.scratch(spark)
    listing_df = _read_snapshot_listing(spark, data_dir)
    for run_date in run_dates:
        landed_df = listing_df.filter(
            f"landed_at <= {literal(clock.start_of_day(run_date, clock.COLLECTOR_TIMEZONE))}"
        )
        with snapshot_load.consuming(warehouse, landed_df, run_date) as batch_df:
            inbox_df = batch_df.selectExpr("*", f"{literal(run_date)} AS run_date")
            warehouse[catalog.SNAPSHOT_INBOX].insert_new(
                inbox_df, [run_date.isoformat()]
            )
    return warehouse[catalog.CONSUMED_FILES].read().drop("landed_at")


def daily_ingest_cycle(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = NIGHTLY_RUN_DATES
) -> DataFrame:
    """Run nightly ingestion for each run date, and return the log of market rows written and new files loaded."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for run_date in run_dates:
        nightly.ingest(inputs, warehouse, run_date)
    return warehouse[catalog.INGEST_LOG].read()


def daily_snapshot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily snapshot means per series and classify the mean sentiment."""
    return snapshots.compute_daily_means(
        snapshots.flatten(
            _read_snapshot_files(spark, data_dir), [DATE_COL, *MARKET_MEASURES]
        )
    )


def late_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time files, then late-arriving files, and return the daily means updated by the second load."""
    warehouse = Warehouse.scratch(spark)
    decoded_df = materialize(
        snapshots.decode(_read_snapshot_files(spark, data_dir)).distinct()
    )
    is_late = f"coalesce({snapshots.IS_LATE}, false)"
    snapshot_load.load_means(warehouse, decoded_df.filter(f"NOT {is_late}"))
    snapshot_load.load_means(warehouse, decoded_df.filter(is_late))
    updated_df = warehouse[catalog.SNAPSHOT_MEANS].read().filter("n_late > 0")
    return updated_df.selectExpr(
        *DAY_KEY, "n_snapshots - n_late AS n_punctual", "n_late", *MARKET_MEASURES
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest parseable snapshot, based on the date and sequence number in its file name."""
    return snapshots.get_latest_stored_readings(
        InputReader(spark, data_dir).read("snapshot_files")
    )


def snapshot_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill intraday readings across failed polls."""
    return snapshots.forward_fill_readings(
        snapshots.flatten(
            _read_snapshot_files(spark, data_dir), ["local_time", *SNAPSHOT_MEASURES]
        )
    )
