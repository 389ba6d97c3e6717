"""Nightly incremental load from API responses to the market table. Cost scales with new data, not with history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tidecast.functions.clock import COLLECTOR_TIMEZONE, start_of_day
from tidecast.functions.sql import with_columns, literal, aggregate_by
from tidecast.operators import snapshots
from tidecast.operators.timeseries import get_latest_rows
from tidecast.plans import collect, refresh, snapshot_load
from tidecast.schemas import DAY_KEY
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.merge import merge
from tidecast.sources.table import Warehouse

POLL_LOOKBACK = timedelta(days=1)


def _log_updated_rows(
    warehouse: Warehouse,
    run_date: date,
    daily_means_df: DataFrame,
    decoded_df: DataFrame,
) -> None:
    """Write the updated rows to the ingest log. On a rerun, only previously unseen files add to ``n_new``."""
    new_counts_df = aggregate_by(
        snapshots.select_valid_records(decoded_df), DAY_KEY, {"n_new": "count(*)"}
    )
    entries_df = with_columns(
        daily_means_df.join(new_counts_df, list(DAY_KEY)),
        {"run_date": literal(run_date)},
    )

    def merge_log_entries(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(entries_df.select(existing_df.columns))
        latest_df = get_latest_rows(
            combined_df,
            DAY_KEY,
            ["n_snapshots"],
            {"n_before": "min(n_snapshots - n_new)"},
        )
        return with_columns(latest_df, {"n_new": "n_snapshots - n_before"})

    warehouse[catalog.INGEST_LOG].rewrite([run_date.isoformat()], merge_log_entries)


def ingest(
    inputs: InputReader,
    warehouse: Warehouse,
    run_date: date,
    lookback: timedelta = POLL_LOOKBACK,
) -> DataFrame:
    """Store new API responses, then load new files, as of the start of ``run_date`` in the collector's time zone.

    Incomplete days and files that land after the cutoff are deferred to a later run. Responses are read starting
    ``lookback`` before the latest stored day; use ``collect_snapshots`` to backfill any that arrive later than that.
    Returns the market rows written for ``run_date``, each with its new (``n_new``) and total (``n_snapshots``) file
    counts. Restarting neither loses nor duplicates data.
    """
    cut_off = literal(start_of_day(run_date, COLLECTOR_TIMEZONE))
    responses_df = inputs.api_responses().filter(f"polled_at < {cut_off}")
    if stored_days := warehouse[catalog.COLLECTED_SNAPSHOTS].partitions():
        watermark = (
            start_of_day(date.fromisoformat(stored_days[-1]), COLLECTOR_TIMEZONE)
            - lookback
        )
        responses_df = responses_df.filter(f"polled_at >= {literal(watermark)}")
    collect.collect_snapshots(warehouse, responses_df, inputs.read("snapshot_files"))

    refresh.import_history(inputs, warehouse, [catalog.MARKET])
    pending_files_df = refresh.pending_files(inputs, warehouse, run_date).filter(
        f"landed_at <= {cut_off}"
    )
    with snapshot_load.consuming(
        warehouse, pending_files_df, run_date, snapshots.decode
    ) as decoded_df:
        daily_means_df = materialize(snapshot_load.store_decoded(warehouse, decoded_df))
        merge(warehouse[catalog.MARKET], daily_means_df)
        _log_updated_rows(warehouse, run_date, daily_means_df, decoded_df)
    return warehouse[catalog.INGEST_LOG].read([run_date.isoformat()])
