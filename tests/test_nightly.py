"""Test that nightly ingestion is incremental and processes every file exactly once."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    at,
    parse_date,
    connect_duckdb,
    append_input_file,
    snapshot,
    collect_sorted_rows,
)
from tidecast.functions.clock import COLLECTOR_TIMEZONE, start_of_day
from tidecast.plans import nightly
from tidecast.queries import sql
from tidecast.queries.defaults import NIGHTLY_RUN_DATES
from tidecast.sources import catalog
from tidecast.sources.filesystem import Folder

HOUR, DAY = 3600, 86400


def test_ingest_is_idempotent_across_interrupted_writes_and_reruns(
    inputs, landing, warehouse, monkeypatch
):
    def make_snapshot_file(
        name_suffix, snapshot_day, landed_offset_days, open_interest
    ):
        return snapshot(
            f"202503{name_suffix}.json",
            f"2025/03/{snapshot_day} 09:00:00",
            landed=at(landed_offset_days * DAY),
            open_interest=open_interest,
        )

    files = [
        make_snapshot_file("20_a", 20, 19, 1),
        make_snapshot_file("21_b", 20, 19.5, 2),
        make_snapshot_file("20_c", 20, 21, 0),
        make_snapshot_file("21_d", 21, 20, 4),
    ]
    append_input_file(
        landing,
        "snapshot_files",
        [*files, files[0], (1, "20250321_e.json", at(20 * DAY), "")],
    )
    history = [
        {"series_id": 1, "trade_date": parse_date(f"2025-03-{n}"), "usdt_supply": 5}
        for n in (19, 20)
    ]
    append_input_file(landing, "market_metrics", history)
    # Synthetic API responses.
    responses = [
        (
            n,
            1,
            at((19.5 + n / 2) * DAY),
            "open_interest",
            200,
            f'{{"openInterest": {n}}}',
        )
        for n in range(4)
    ]
    append_input_file(landing, "api_responses", responses * 2)
    original_publish = Folder.publish_text
    interrupted_paths = set()

    def fail_once_per_table(folder, name, text):
        if folder.path not in interrupted_paths:
            interrupted_paths.add(folder.path)
            raise InterruptedError
        original_publish(folder, name, text)

    nightly.ingest(inputs, warehouse, NIGHTLY_RUN_DATES[0])
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", fail_once_per_table)
        while not any(
            path.endswith(catalog.CONSUMED_FILES.name) for path in interrupted_paths
        ):
            with pytest.raises(InterruptedError):
                nightly.ingest(inputs, warehouse, NIGHTLY_RUN_DATES[1])
    for run_date in (*NIGHTLY_RUN_DATES[1:], NIGHTLY_RUN_DATES[1]):
        nightly.ingest(inputs, warehouse, run_date)

    expected = (
        connect_duckdb(str(landing))
        .sql(sql.build_statement("daily_ingest_cycle"))
        .to_arrow_table()
    )
    assert_same_rows(warehouse[catalog.INGEST_LOG].read(), expected)
    market_df = (
        warehouse[catalog.MARKET]
        .read()
        .selectExpr("day(trade_date)", "open_interest", "usdt_supply")
    )
    assert collect_sorted_rows(market_df) == [
        (19, None, 5),
        (20, 1.5, None),
        (21, pytest.approx(7 / 3), None),
        (22, 3, None),
    ]
    assert collect_sorted_rows(
        warehouse[catalog.SNAPSHOT_QUARANTINE].read(), "reason"
    ) == [("empty",)]
    assert warehouse[catalog.CONSUMED_FILES].read().count() == 9
