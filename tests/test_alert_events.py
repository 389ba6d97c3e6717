"""Test that the alert log records each change once, matches a replay up to its horizon, and keeps only open alerts in state."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import alerts_by_hand as by_hand
from tests.support import at, create_df, append_input_file, collect_sorted_rows
from tests.test_streams import reference_alerts, given
from tidecast.operators.alerts import rebuild_alerts_from_changes
from tidecast.queries.defaults import CUT_OFF
from tidecast.queries.streams import stream_alerts
from tidecast.sources import catalog
from tidecast.sources.filesystem import Folder
from tidecast.streaming.alert_events import start_alert_events_stream, settle


@pytest.fixture
def arrive(spark, inputs, landing, warehouse):
    def ingest_samples(samples, rules=by_hand.RULES[:1]):
        if samples:
            append_input_file(landing, "metric_samples", samples)
        samples_stream = inputs.stream("metric_samples")
        rules_df = create_df(spark, "alert_rules", rules)
        start_alert_events_stream(
            warehouse, samples_stream, rules_df, state_partitions=2
        ).awaitTermination()

    return ingest_samples


def sample(series_id, offset_s, value, delay=0):
    return series_id, "m", None, at(offset_s), value, at(offset_s + delay)


def read_alert_events(warehouse):
    return collect_sorted_rows(
        warehouse[catalog.ALERT_EVENTS].read(), "changed_at", "alert_state"
    )


def count_state_store_rows(warehouse):
    return (
        warehouse.spark.read.format("statestore")
        .load(f"{warehouse.path}/stream_checkpoints/alert_tracks")
        .count()
    )


def test_log_matches_replay_despite_crashes_before_and_after_horizon_commit(
    spark, arrive, warehouse, monkeypatch
):
    samples = by_hand.generate_random_samples(4, count=60)
    event_log = warehouse[catalog.ALERT_EVENTS]
    original_publish = Folder.publish_text
    rules_df = create_df(spark, "alert_rules", by_hand.RULES)
    for start_s, end_s, commit_horizon in ((0, 15_000, False), (15_000, 500_000, True)):

        def fail_on_horizon_write(folder, file, text, commit_horizon=commit_horizon):
            is_horizon = Path(folder.path).name == catalog.ALERT_HORIZON.name
            if commit_horizon or not is_horizon:
                original_publish(folder, file, text)
            if is_horizon:
                raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "publish_text", fail_on_horizon_write)
            arrive(
                [row for row in samples if at(start_s) < row[5] <= at(end_s)],
                by_hand.RULES,
            )
        settle(warehouse, rules_df, at(end_s - 3600))
        arrive([], by_hand.RULES)

    for as_of in (at(9000), at(30_000), at(400_000)):
        assert Counter(
            collect_sorted_rows(rebuild_alerts_from_changes(event_log.read(), as_of))
        ) == reference_alerts(samples, by_hand.RULES, as_of)
    assert (
        event_log.read().count()
        == event_log.read().select(*event_log.spec.keys).distinct().count()
    )
    late_keys = {row[:4] for row in samples if (row[5] - row[3]).total_seconds() > 3600}
    assert warehouse[catalog.LATE_SAMPLES].read().count() == len(late_keys) > 0


def test_idle_series_fires_then_resolves_on_timeout_and_evicts_state(arrive, warehouse):
    arrive([sample(1, 0, 0.9), sample(2, 3660, 0.1)])
    assert (
        read_alert_events(warehouse) == [(at(0), "pending")]
        and count_state_store_rows(warehouse) == 1
    )

    duplicate = sample(1, 0, 0.9)
    late = sample(1, 30, 0.1)
    future_dated = sample(3, 10**8, 0.9, delay=-(10**8))
    arrive([duplicate, late, future_dated, sample(2, 4500, 0.1)])
    assert read_alert_events(warehouse) == [(at(0), "pending"), (at(60), "firing")]
    assert collect_sorted_rows(warehouse[catalog.LATE_SAMPLES].read()) == [late]

    files_before = set(warehouse[catalog.ALERT_EVENTS].read().inputFiles())
    arrive([sample(2, 4501, 0.1)])
    assert (
        read_alert_events(warehouse)[2:] == [(at(900), "resolved")]
        and count_state_store_rows(warehouse) == 0
    )
    assert files_before < set(warehouse[catalog.ALERT_EVENTS].read().inputFiles())


def test_flapping_series_sends_two_rows_per_hour_to_stateful_operator(
    spark, arrive, warehouse
):
    arrive(
        [
            *(sample(1, second, 0.1 if second % 2 else 0.9) for second in range(7200)),
            sample(2, 20_000, 0.1),
        ]
    )
    assert Counter(state for _, state in read_alert_events(warehouse)) == {
        "pending": 3600,
        "cleared": 3600,
    }
    assert (
        spark.read.parquet(f"{warehouse.path}/slot_edges")
        .filter("series_id = 1")
        .count()
        == 4
    )


def test_alerts_rebuilt_from_log_match_reference_replay(spark, data_dir):
    samples, rules = (
        [tuple(row.values()) for row in given(data_dir, name).to_pylist()]
        for name in ("metric_samples", "alert_rules")
    )
    assert Counter(
        collect_sorted_rows(stream_alerts(spark, data_dir, from_log=True))
    ) == reference_alerts(samples, rules, CUT_OFF)
