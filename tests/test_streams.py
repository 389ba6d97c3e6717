"""Streaming results match the batch job regardless of micro-batch boundaries, duplicates or replays after a restart."""

import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import alerts_by_hand as by_hand
from tests.support import (
    assert_same_rows,
    at,
    parse_date,
    connect_duckdb,
    create_df,
    append_input_file,
    snapshot,
    collect_sorted_rows,
)
from tidecast.queries import sql
from tidecast.queries.defaults import AS_OF, CUT_OFF
from tidecast.queries.streams import stream_alerts, stream_bar_upsert
from tidecast.sources import catalog
from tidecast.sources.filesystem import Folder
from tidecast.sources.table import Warehouse
from tidecast.streaming.alerts import start_alerts_stream
from tidecast.streaming.prices import start_bars_stream
from tidecast.streaming.snapshots import (
    first_open_day,
    start_closed_days_stream,
    start_daily_means_stream,
    start_gauges_stream,
    start_polls_stream,
)

STATES = {
    (True, False): "firing",
    (True, True): "resolved",
    (False, False): "pending",
    (False, True): "cleared",
}


@pytest.fixture
def deliver(inputs, landing, monkeypatch):
    """Stream three shuffled, overlapping files, inject one failure just after the commit to ``spec``, then restart."""

    def run_with_restart(input_name, table, spec, start_query):
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        first, second, third = np.array_split(shuffled_indices, 3)
        append_input_file(landing, input_name, table.take(first))
        start_query(inputs.stream(input_name)).awaitTermination()
        append_input_file(landing, input_name, table.take(second))
        append_input_file(
            landing, input_name, table.take(np.concatenate([third, first[:20]]))
        )

        original_publish = Folder.publish_text

        def publish_then_fail(folder, file, text):
            original_publish(folder, file, text)
            if Path(folder.path).name == spec.name:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            start_query(inputs.stream(input_name, files_per_batch=1)).awaitTermination()
        start_query(inputs.stream(input_name, files_per_batch=1)).awaitTermination()

    return run_with_restart


def given(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet")


def query_expected_rows(input_dir, query_name):
    return (
        connect_duckdb(input_dir).sql(sql.build_statement(query_name)).to_arrow_table()
    )


def test_gauges_stream_matches_batch(deliver, warehouse, small_dir):
    spec = catalog.MARKET_GAUGES
    deliver(
        "snapshot_files",
        given(small_dir, "snapshot_files"),
        spec,
        lambda stream: start_gauges_stream(warehouse, stream),
    )
    assert_same_rows(
        warehouse[spec].read(), query_expected_rows(small_dir, "stream_latest_gauges")
    )


def test_daily_means_stream_matches_batch(deliver, warehouse, small_dir):
    files = given(small_dir, "snapshot_files")
    deliver(
        "snapshot_files",
        files,
        catalog.READINGS,
        lambda stream: start_daily_means_stream(warehouse, stream, lambda: AS_OF),
    )
    assert_same_rows(
        warehouse[catalog.SNAPSHOT_MEANS].read().drop("n_late"),
        query_expected_rows(small_dir, "stream_daily_mean"),
    )
    assert (
        warehouse[catalog.SNAPSHOT_QUARANTINE].read().count()
        == query_expected_rows(small_dir, "snapshot_rejects").num_rows
    )


def test_daily_mean_is_published_only_after_day_ends(inputs, landing, warehouse):
    append_input_file(
        landing,
        "snapshot_files",
        [snapshot("a", "2025/02/28 23:59:59"), snapshot("b", "2025/03/01 00:00:00")],
    )
    for today, expected_days in (("2025-03-01", 1), ("2025-03-02", 2)):
        start_daily_means_stream(
            warehouse,
            inputs.stream("snapshot_files"),
            lambda today=today: parse_date(today),
        ).awaitTermination()
        assert warehouse[catalog.SNAPSHOT_MEANS].read().count() == expected_days


def test_days_close_by_event_time_and_accept_late_files(
    inputs, landing, warehouse, configure
):
    def ingest(*files):
        append_input_file(
            landing,
            "snapshot_files",
            [
                snapshot(timestamp, timestamp, landed=at(arrival_hours * 3600))
                for timestamp, arrival_hours in files
            ],
        )
        start_closed_days_stream(
            warehouse, inputs.stream("snapshot_files")
        ).awaitTermination()
        means_query = start_daily_means_stream(
            warehouse,
            inputs.stream("snapshot_files"),
            lambda: first_open_day(warehouse),
        )
        means_query.awaitTermination()
        return collect_sorted_rows(
            warehouse[catalog.SNAPSHOT_MEANS]
            .read()
            .selectExpr("day(trade_date)", "n_snapshots")
        )

    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.shuffle.partitions", "2")
    first_file = ("2025/03/01 09:00:00", 2)
    future_dated_file = ("2099/01/01 00:00:00", 3)
    assert ingest(first_file, future_dated_file, ("2025/03/02 00:05:00", 17)) == []
    assert ingest(("2025/03/02 00:15:00", 17)) == [(1, 1)]
    assert ingest(first_file, ("2025/03/01 10:00:00", 900)) == [(1, 2)]


def test_polls_stream_matches_batch(deliver, warehouse, data_dir):
    responses = given(data_dir, "api_responses")
    deliver(
        "api_responses",
        responses,
        catalog.POLL_ANSWERS,
        lambda stream: start_polls_stream(warehouse, stream),
    )
    assert_same_rows(
        warehouse[catalog.POLL_SNAPSHOTS].read(),
        query_expected_rows(data_dir, "snapshot_assemble"),
    )


def test_streamed_prices_partition_old_history_by_month(spark, small_dir):
    partitions = {
        Path(file).parent.name
        for file in stream_bar_upsert(spark, small_dir).inputFiles()
    }
    assert {"part=2025-01", "part=2025-02-01"} < partitions and len(partitions) < 110


def reference_alerts(samples, rules, now):
    on_time_samples = [
        row for row in samples if (row[5] - row[3]).total_seconds() <= 3600
    ]
    return Counter(
        (*row[:6], STATES[bool(row[4]), bool(row[5])])
        for row in by_hand.compute_alert_episodes(on_time_samples, rules, now)
    )


def read_stored_alerts(warehouse):
    return Counter(
        row[:7]
        for row in collect_sorted_rows(
            warehouse[catalog.ALERTS].read().filter("alert_state IS NOT NULL")
        )
    )


def test_alerts_match_reference_after_each_batch_in_arrival_order(
    spark, inputs, landing, warehouse
):
    warehouse.fine_partitions = True
    rules_df = create_df(spark, "alert_rules", by_hand.RULES)
    samples = by_hand.generate_random_samples(4, count=60)
    previous_cutoff = at(0)
    for now in (at(9000), at(30_000), at(500_000)):
        append_input_file(
            landing,
            "metric_samples",
            [row for row in samples if previous_cutoff < row[5] <= now],
        )
        start_alerts_stream(
            warehouse, inputs.stream("metric_samples"), rules_df, lambda now=now: now
        ).awaitTermination()
        assert read_stored_alerts(warehouse) == reference_alerts(
            [row for row in samples if row[5] <= now], by_hand.RULES, now
        )
        previous_cutoff = now
    late_keys = {row[:4] for row in samples if (row[5] - row[3]).total_seconds() > 3600}
    assert warehouse[catalog.LATE_SAMPLES].read().count() == len(late_keys) > 0


def test_alerts_handle_out_of_order_and_replayed_samples(spark, deliver, warehouse):
    rules_df = create_df(spark, "alert_rules", by_hand.RULES)
    samples = by_hand.generate_random_samples(5, count=60)
    now = at(40_000)
    table = create_df(spark, "metric_samples", samples).toArrow()
    deliver(
        "metric_samples",
        table,
        catalog.PUNCTUAL_SAMPLES,
        lambda stream: start_alerts_stream(warehouse, stream, rules_df, lambda: now),
    )
    assert read_stored_alerts(warehouse) == reference_alerts(
        samples, by_hand.RULES, now
    )


def test_alert_for_idle_series_fires_then_resolves(spark, inputs, landing, warehouse):
    rules_df = create_df(spark, "alert_rules", by_hand.RULES[:1])
    append_input_file(landing, "metric_samples", [(1, "m", None, at(0), 0.9, at(0))])
    for now, state in ((at(59), "pending"), (at(60), "firing"), (at(900), "resolved")):
        start_alerts_stream(
            warehouse, inputs.stream("metric_samples"), rules_df, lambda now=now: now
        ).awaitTermination()
        assert collect_sorted_rows(warehouse[catalog.ALERTS].read(), "alert_state") == [
            (state,)
        ]


def test_batch_does_not_rewrite_open_alerts_in_other_shards(
    spark, inputs, landing, warehouse
):
    rules_df = create_df(spark, "alert_rules", by_hand.RULES[:1])
    table = warehouse[catalog.ALERTS]
    for offset_seconds, series_ids in ((0, range(40)), (70, [7])):
        append_input_file(
            landing,
            "metric_samples",
            [
                (series_id, "m", None, at(offset_seconds), 0.9, at(offset_seconds))
                for series_id in series_ids
            ],
        )
        start_alerts_stream(
            warehouse, inputs.stream("metric_samples"), rules_df, lambda: at(80)
        ).awaitTermination()
    assert collect_sorted_rows(table.read(), "series_id", "alert_state") == [
        (series_id, "firing") for series_id in range(40)
    ]
    assert len(table.partitions()) > 10 and len(table.retired_folders()) == 1


def test_running_stream_resolves_alerts_without_new_samples(
    spark, inputs, landing, warehouse
):
    rules_df = create_df(spark, "alert_rules", by_hand.RULES[:1])
    clock = [at(60)]
    append_input_file(landing, "metric_samples", [(1, "m", None, at(0), 0.9, at(0))])
    query = start_alerts_stream(
        warehouse,
        inputs.stream("metric_samples"),
        rules_df,
        lambda: clock[-1],
        every="1 second",
    )
    deadline = time.monotonic() + 180
    try:
        for state in ("firing", "resolved"):
            while collect_sorted_rows(
                warehouse[catalog.ALERTS].read(), "alert_state"
            ) != [(state,)]:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
            clock.append(at(900))
    finally:
        query.stop()


def test_alert_query_matches_reference_implementation(spark, data_dir):
    samples, rules = (
        [tuple(row.values()) for row in given(data_dir, name).to_pylist()]
        for name in ("metric_samples", "alert_rules")
    )
    assert Counter(
        collect_sorted_rows(stream_alerts(spark, data_dir))
    ) == reference_alerts(samples, rules, CUT_OFF)


def make_input_row(input_name: str, day_offset: int):
    timestamp = at(day_offset * 86400)
    return {
        "snapshot_files": snapshot(
            f"{day_offset}.json", f"{timestamp:%Y/%m/%d} 09:00:00"
        ),
        "api_responses": {
            "response_id": day_offset,
            "series_id": 1,
            "polled_at": timestamp,
            "feed": "spot_price",
        },
        "price_bars": {
            "bar_id": day_offset,
            "series_id": 1,
            "market": "spot",
            "bar_date": timestamp.date(),
            "fetched_at": timestamp,
        },
        "metric_samples": (1, "m", None, timestamp, 0.9, timestamp),
    }[input_name]


@pytest.mark.parametrize(
    ("name", "specs"),
    [
        (
            "snapshot_files",
            [catalog.READINGS, catalog.READING_TOTALS, catalog.SNAPSHOT_MEANS],
        ),
        ("api_responses", [catalog.POLL_ANSWERS, catalog.POLL_SNAPSHOTS]),
        ("price_bars", [catalog.SETTLED_BARS, catalog.PRICES]),
        ("metric_samples", [catalog.PUNCTUAL_SAMPLES, catalog.ALERTS]),
    ],
)
def test_small_batch_does_not_rewrite_other_daily_partitions(
    spark, inputs, landing, warehouse, name, specs
):
    rules_df = create_df(spark, "alert_rules", by_hand.RULES[:1])
    start_query = {
        "snapshot_files": lambda stream: start_daily_means_stream(
            warehouse, stream, lambda: AS_OF
        ),
        "api_responses": lambda stream: start_polls_stream(warehouse, stream),
        "price_bars": lambda stream: start_bars_stream(
            Warehouse(spark, warehouse.path, fine_partitions=True), stream
        ),
        "metric_samples": lambda stream: start_alerts_stream(
            warehouse, stream, rules_df, lambda: CUT_OFF
        ),
    }[name]
    for day_offsets in ([0, 1], [2]):
        append_input_file(
            landing, name, [make_input_row(name, offset) for offset in day_offsets]
        )
        start_query(inputs.stream(name)).awaitTermination()
    for spec in specs:
        assert (
            len(warehouse[spec].partitions()) == 3
            and warehouse[spec].retired_folders() == []
        )
