"""Running aggregates and sessionization that scale to large or skewed groups.

A plain window function processes each group in a single task. Here the input has a ``block`` column that is
non-decreasing in sort order (nulls first), such as the hour of a timestamp. Blocks are processed in parallel, and
the pass that propagates state from earlier blocks reads only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidecast.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    column_list,
    with_columns,
    over,
    quoted,
    aggregate_by,
)
from tidecast.session import materialize, small_tasks

BLOCK_ROWS = 8192


def _row_aggregate_sql(agg_func: str, expr: str) -> str:
    return f"last({expr}, true)" if agg_func == "last" else f"{agg_func}({expr})"


def _block_aggregate_sql(agg_func: str, expr: str, order_sql: str) -> str:
    if agg_func == "last":
        return f"max_by({expr}, IF({expr} IS NULL, NULL, ({order_sql})))"
    return f"{agg_func}({expr})"


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    include_current: bool = True,
    keep_tasks: bool = False,
) -> DataFrame:
    """Add or replace columns with running aggregates, partitioned by ``keys`` and ordered by ``order_by``.

    ``aggregates`` maps each output column to a function (``sum``, ``max`` or ``last``, all of which ignore nulls) and
    its input SQL expression. Each block is prefixed with a seed row holding the aggregate of all preceding blocks.

    Set ``keep_tasks`` for the output of ``add_range_blocks`` to use as many tasks as the input has partitions.
    """
    block_keys = ["block", *keys]
    order_sql = column_list(order_by)
    preceding_blocks_window = over(keys, "block", ROWS_BEFORE_CURRENT)
    block_window = over(
        block_keys,
        f"is_own, {order_sql}",
        ROWS_THROUGH_CURRENT if include_current else ROWS_BEFORE_CURRENT,
    )

    input_exprs = {}
    block_aggs = {}
    seed_exprs = {}
    running_exprs = {}
    for name, (agg_func, expr) in aggregates.items():
        input_col = f"{name}_input"
        input_exprs[input_col] = expr
        block_aggs[input_col] = _block_aggregate_sql(
            agg_func, quoted(input_col), order_sql
        )
        seed_exprs[input_col] = (
            f"{_row_aggregate_sql(agg_func, quoted(input_col))} {preceding_blocks_window}"
        )
        running_exprs[name] = (
            f"{_row_aggregate_sql(agg_func, quoted(input_col))} {block_window}"
        )

    input_df = with_columns(df, input_exprs | {"is_own": "true"})
    seed_rows_df = with_columns(
        aggregate_by(input_df, block_keys, block_aggs), seed_exprs | {"is_own": "false"}
    )
    seeded_df = input_df.unionByName(seed_rows_df, allowMissingColumns=True)
    if (
        keep_tasks
        and (num_partitions := df.rdd.getNumPartitions())
        > df.sparkSession.sparkContext.defaultParallelism
    ):
        seeded_df = seeded_df.repartition(num_partitions, *map(quoted, block_keys))
    return (
        with_columns(seeded_df, running_exprs)
        .filter("is_own")
        .drop("is_own", *input_exprs)
    )


def sessionize_spans(
    spans_df: DataFrame, keys: Sequence[str], superseding: bool = False
) -> DataFrame:
    """Group spans into sessions and add ``stretch_start``, the earliest ``since`` in each span's session.

    A span covers ``since`` to ``until`` inclusive, and spans that overlap or touch share a session. With
    ``superseding``, each span also ends all earlier ones, as when a new sample replaces the previous one.
    Keys must not be null; wrap nullable keys in a struct.
    """
    block_keys = ["block", *keys]
    end_agg_func = "last" if superseding else "max"

    # Sessionize each block independently, ignoring preceding blocks.
    previous_end_expr = f"{_row_aggregate_sql(end_agg_func, 'until')} {over(block_keys, 'since', ROWS_BEFORE_CURRENT)}"
    session_starts_df = spans_df.selectExpr(
        "*", f"IF({previous_end_expr} >= since, NULL, since) AS opening"
    )
    local_sessions_df = session_starts_df.selectExpr(
        *spans_df.columns, f"max(opening) {over(block_keys, 'since')} AS local_start"
    )

    # For each block, find the end and start of the session carried over from preceding blocks.
    preceding_blocks_window = over(keys, "block", ROWS_BEFORE_CURRENT)
    block_aggs = {
        "first": "min(since)",
        "last_start": "max(local_start)",
        "reach": _block_aggregate_sql(end_agg_func, "until", "since"),
    }
    blocks_df = with_columns(
        aggregate_by(local_sessions_df, block_keys, block_aggs),
        {
            "incoming": f"{_row_aggregate_sql(end_agg_func, 'reach')} {preceding_blocks_window}"
        },
    )
    if superseding:
        blocks_df = with_columns(
            blocks_df, {"incoming": "IF(incoming > first, first, incoming)"}
        )
    incoming_start_expr = (
        f"max(IF(incoming >= last_start, NULL, last_start)) {preceding_blocks_window}"
    )
    carryover_df = blocks_df.selectExpr(
        *block_keys, "incoming", f"{incoming_start_expr} AS incoming_start"
    )

    # Merge local sessions into the carried-over session if they start at or before its end.
    session_start_expr = (
        "IF(incoming >= local_start, incoming_start, local_start) AS stretch_start"
    )
    return local_sessions_df.join(carryover_df, block_keys).selectExpr(
        *spans_df.columns, session_start_expr
    )


def add_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column that splits the sorted rows into blocks of up to ``BLOCK_ROWS``.

    Rows must be unique on ``keys`` and ``order_by``. Unlike time buckets, these blocks stay balanced on skewed data.
    Spark samples the data to choose its sort ranges, so the result is materialized to give downstream readers and
    retried tasks the same blocks. The sort and its upstream shuffles run in small tasks, so a larger input increases
    the task count rather than the memory per task.
    """
    sorted_df = df.sort(*map(quoted, (*keys, *order_by)))
    with small_tasks(df.sparkSession):
        return materialize(
            sorted_df.selectExpr(
                "*", f"monotonically_increasing_id() div {BLOCK_ROWS} AS block"
            )
        )
