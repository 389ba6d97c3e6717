"""Block-wise computations match a sequential pass over each group, regardless of the block boundaries."""

import random
from itertools import groupby
from unittest import mock

import pytest

from tests.support import create_df, collect_sorted_rows
from tidecast.operators.running import (
    add_running_aggregates,
    sessionize_spans,
    add_range_blocks,
)

AGGREGATES = {"total": ("sum", "x"), "highest": ("max", "x"), "latest": ("last", "x")}


def generate_readings():
    rng = random.Random(3)
    return [
        (key, time, rng.randint(-9, 9) if rng.random() < 0.2 else None)
        for key, size in ((None, 30), ("hot", 300), ("lone", 1))
        for time in sorted(rng.sample(range(1000), size))
    ]


def reference_running_aggregates(rows, include_current):
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            values = [
                x for _, _, x in group[: index + include_current] if x is not None
            ]
            yield (
                (*row, sum(values), max(values), values[-1])
                if values
                else (*row, None, None, None)
            )


@pytest.mark.parametrize(
    ("width", "include_current"), [(1, True), (17, True), (17, False), (5000, False)]
)
def test_running_aggregates_span_time_blocks(spark, width, include_current):
    blocked_df = create_df(
        spark, "k string, t int, x int", generate_readings()
    ).selectExpr("*", f"t div {width} AS block")
    actual = add_running_aggregates(
        blocked_df, ["k"], ["t"], AGGREGATES, include_current
    ).drop("block")
    assert collect_sorted_rows(actual) == list(
        reference_running_aggregates(generate_readings(), include_current)
    )


def test_range_blocks_split_skewed_group(spark, configure, monkeypatch):
    monkeypatch.setattr("tidecast.operators.running.BLOCK_ROWS", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocked_df = add_range_blocks(
        create_df(spark, "k string, t int, x int", generate_readings()), ["k"], ["t"]
    )
    assert (
        max(
            size for _, size in collect_sorted_rows(blocked_df.groupBy("block").count())
        )
        == 16
    )
    assert collect_sorted_rows(
        add_running_aggregates(blocked_df, ["k"], ["t"], AGGREGATES).drop("block")
    ) == list(reference_running_aggregates(generate_readings(), True))


@pytest.mark.parametrize("width", [1, 25, 5000])
@pytest.mark.parametrize("superseding", [False, True])
def test_sessions_span_block_boundaries(spark, width, superseding):
    rng = random.Random(width)
    spans = []
    expected = []
    for key in range(3):
        starts = (
            rng.sample(range(2000), 150)
            if superseding
            else rng.choices(range(2000), k=150)
        )
        session_end = session_start = -1
        for since in sorted(starts):
            until = since + rng.choice([0, 1, 5, 5, 12, 12, 90])
            session_start = session_start if since <= session_end else since
            session_end = until if superseding else max(session_end, until)
            spans.append((key, since, until))
            expected.append((key, since, until, session_start))
    blocked_df = create_df(
        spark, "k int, since bigint, until bigint", spans
    ).selectExpr("*", f"since div {width} AS block")
    assert collect_sorted_rows(
        sessionize_spans(blocked_df, ["k"], superseding).drop("block")
    ) == sorted(expected)


def test_partition_count_scales_beyond_session_default_for_large_input(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = spark.conf.getAll
    row_count = 4000 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).selectExpr(
        "'hot' AS k", f"{row_count} - id AS t", "1 AS x"
    )
    with mock.patch("tidecast.session._SMALL_TASK_BYTES", 8192, create=True):
        blocked_df = add_range_blocks(df, ["k"], ["t"])
    assert blocked_df.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf
    totals_df = add_running_aggregates(
        blocked_df, ["k"], ["t"], {"total": ("sum", "x")}, keep_tasks=True
    )
    assert totals_df.rdd.getNumPartitions() == blocked_df.rdd.getNumPartitions()
    assert totals_df.filter("total = t").count() == row_count
