"""Detect breakouts: runs of intraday prices outside the previous calendar month's or year's range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidecast.functions.numeric import finite_or_null
from tidecast.functions.periods import MONTHS_PER_UNIT
from tidecast.functions.sql import with_columns, aggregate_by
from tidecast.operators.running import add_running_aggregates, add_range_blocks
from tidecast.schemas import DATE_COL, SERIES_COL

BREAKOUT_OPERATORS = {"high": ">", "low": "<"}
_ORDER_COLUMNS = ("local_time", "file_name")


def _add_prior_period_extremes(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the start date, high and low of the previous month and year to each reading, e.g. ``month_high``."""
    for horizon, months in MONTHS_PER_UNIT.items():
        start_col = f"{horizon}_start"
        period_expr = f"trunc({DATE_COL}, '{horizon}')"
        extreme_aggs = {
            f"{horizon}_high": f"max({finite_or_null('spot_high')})",
            f"{horizon}_low": f"min({finite_or_null('spot_low')})",
        }
        limits_df = aggregate_by(
            with_columns(prices, {start_col: period_expr}),
            [SERIES_COL, start_col],
            extreme_aggs,
        )
        # A new join key forces the limits to be reshuffled, which Spark needs in order to split a skewed series.
        shifted_limits_df = with_columns(
            limits_df, {"period": f"add_months({start_col}, {months})"}
        )
        readings = with_columns(readings, {"period": period_expr}).join(
            shifted_limits_df, [SERIES_COL, "period"], "left"
        )
    return readings.drop("period")


def find_breakouts(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive readings in a series that breach the same limit.

    Readings with a null price are skipped, and a period without a finite high or low sets no limit. Runs are found
    with gaps-and-islands: readings in a run share the same running count of non-breaching readings. The count is
    computed in range blocks to handle skewed series.
    """
    blocked_df = add_range_blocks(
        _add_prior_period_extremes(readings.filter("spot_price IS NOT NULL"), prices),
        [SERIES_COL],
        _ORDER_COLUMNS,
    )
    running_counts, stack_rows = {}, []
    for horizon in MONTHS_PER_UNIT:
        for side, operator in BREAKOUT_OPERATORS.items():
            limit_col = f"{horizon}_{side}"
            running_counts[f"{limit_col}_kept"] = (
                "sum",
                f"IF(spot_price {operator} {limit_col}, 0, 1)",
            )
            stack_rows.append(
                f"'{horizon}', '{side}', {horizon}_start, {limit_col}, {limit_col}_kept, spot_price {operator} {limit_col}"
            )

    run_keys = ["horizon", "side", "period_start", "limit_price", "n_kept"]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(run_keys)}, broken)"
    breaches_df = (
        add_running_aggregates(
            blocked_df, [SERIES_COL], _ORDER_COLUMNS, running_counts, keep_tasks=True
        )
        .selectExpr("*", stack_expr)
        .filter("broken")
    )
    summary_aggs = {
        "first_file": "min(struct(local_time, file_name)).file_name",
        "first_time": "min(local_time)",
        "last_time": "max(local_time)",
        "n_snapshots": "count(*)",
        "extreme_price": "IF(side = 'high', max(spot_price), min(spot_price))",
    }
    return aggregate_by(breaches_df, [SERIES_COL, *run_keys], summary_aggs).select(
        SERIES_COL,
        "horizon",
        "side",
        "first_file",
        "period_start",
        "limit_price",
        *list(summary_aggs)[1:],
    )
