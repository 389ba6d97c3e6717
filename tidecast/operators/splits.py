"""Build date ranges per training run and cross-validation folds per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidecast.functions.clock import (
    month_end,
    month_label,
    month_number,
    month_start,
    utc_date,
)
from tidecast.functions.periods import MAX_SPLIT_MONTHS, MONTHS_PER_UNIT, WARMUP_MONTHS
from tidecast.functions.sql import ALL_ROWS, literal, over, quoted, aggregate_by
from tidecast.schemas import DATE_COL, MONTH_COL, SERIES_COL

SPLIT_DATE_COLUMNS = ("train_start", "train_end", "test_start", "test_end")


def _split_months_sql(split_name: str) -> str:
    """Return SQL for a split's length in months, which is null if its settings are invalid."""
    when_clauses = " ".join(
        f"WHEN {literal(unit)} THEN {months}"
        for unit, months in MONTHS_PER_UNIT.items()
    )
    return f"IF({split_name}_value BETWEEN 1 AND {MAX_SPLIT_MONTHS}, {split_name}_value * CASE {split_name}_unit {when_clauses} END, NULL)"


def build_run_calendars(runs_df: DataFrame) -> DataFrame:
    """Compute each run's train, test, scan and refresh date ranges. The first three are null for invalid settings."""
    settings_df = runs_df.selectExpr(
        "run_id",
        SERIES_COL,
        f"{utc_date('started_at')} AS as_of",
        f"{_split_months_sql('train')} AS train_months",
        f"{_split_months_sql('test')} AS test_months",
        "IF(delay_one_month <=> false, 0, 1) AS delay",
    )
    anchored_df = settings_df.selectExpr(
        "*",
        f"IF(train_months + test_months IS NULL, NULL, add_months({month_start('as_of')}, -delay)) AS after_test",
    )
    return anchored_df.selectExpr(
        "run_id",
        SERIES_COL,
        "as_of",
        "after_test IS NOT NULL AS is_valid",
        "add_months(after_test, -test_months - train_months) AS train_start",
        "add_months(after_test, -test_months) - 1 AS train_end",
        "add_months(after_test, -test_months) AS test_start",
        "after_test - 1 AS test_end",
        f"add_months(after_test, -test_months - train_months - {WARMUP_MONTHS}) AS scan_start",
        "last_day(after_test) AS scan_end",
        f"add_months({month_start('as_of')}, -1) AS refresh_start",
        "as_of - 1 AS refresh_end",
    )


def _explode_by_month(ranges_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each date range into one row per month. Using the month as a join key turns a range join into an
    equi-join, and reduces skew by spreading a series with many runs over one key per month.
    """
    months_expr = f"transform(sequence({month_number(start_col)}, {month_number(end_col)}), n -> {month_label(month_end('n'))})"
    return ranges_df.filter(f"{start_col} <= {end_col}").selectExpr(
        "*", f"explode({months_expr}) AS {MONTH_COL}"
    )


def join_daily_to_ranges(
    ranges_df: DataFrame, daily_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each range to its series' daily rows between ``start_col`` and ``end_col``, inclusive.

    If ``daily_df`` is partitioned by ``month``, partitions outside every range are pruned. The list of distinct months
    is bounded by the calendar, so it can be broadcast for partition pruning regardless of the number of ranges.
    """
    range_months_df = _explode_by_month(ranges_df, start_col, end_col)
    if MONTH_COL in daily_df.columns:
        daily_with_month_df = daily_df.join(
            range_months_df.select(MONTH_COL).distinct().hint("broadcast"),
            MONTH_COL,
            "semi",
        )
    else:
        daily_with_month_df = daily_df.selectExpr(
            "*", f"{month_label(DATE_COL)} AS {MONTH_COL}"
        )
    return (
        range_months_df.join(daily_with_month_df, [SERIES_COL, MONTH_COL])
        .filter(f"{DATE_COL} BETWEEN {start_col} AND {end_col}")
        .drop(MONTH_COL)
    )


def profile_slices(calendars_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Count the days and months with data in each valid run's warm-up, train, test and label slices.

    Slices cover whole months, so daily rows are pre-aggregated by month once, regardless of how many runs use them.
    """
    slices_df = calendars_df.filter("is_valid").selectExpr(
        "run_id",
        SERIES_COL,
        """stack(4,
            'warmup', scan_start, train_start - 1,
            'train', train_start, train_end,
            'test', test_start, test_end,
            'label', test_end + 1, scan_end) AS (slice_name, slice_start, slice_end)""",
    )
    monthly_stats_df = aggregate_by(
        daily_df.selectExpr(
            SERIES_COL, DATE_COL, f"{month_label(DATE_COL)} AS {MONTH_COL}"
        ),
        [SERIES_COL, MONTH_COL],
        {
            "n_days": "count(*)",
            "first_date": f"min({DATE_COL})",
            "last_date": f"max({DATE_COL})",
        },
    )
    return aggregate_by(
        _explode_by_month(slices_df, "slice_start", "slice_end").join(
            monthly_stats_df, [SERIES_COL, MONTH_COL], "left"
        ),
        ["run_id", "slice_name", SERIES_COL],
        {
            "n_days": "coalesce(sum(n_days), 0)",
            "n_months": "count(n_days)",
            "first_date": "min(first_date)",
            "last_date": "max(last_date)",
        },
    )


def _add_row_numbers(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    return df.selectExpr(
        *map(quoted, (*keys, time_col)),
        f"row_number() {over(keys, quoted(time_col))} AS row_no",
        f"int(count(*) {over(keys, quoted(time_col), ALL_ROWS)}) AS n_rows",
    )


def build_expanding_folds(
    df: DataFrame,
    n_folds: int = 4,
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Build expanding-window folds that each validate on one of the last rows and train on all preceding rows.

    Series with ``n_folds`` rows or fewer are dropped, because their first fold would have no training data.
    """
    numbered_df = _add_row_numbers(df, keys, time_col).filter(f"n_rows > {n_folds}")
    validation_row_expr = f"n_rows - {n_folds - 1} + fold"
    folds_df = numbered_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS fold"
    ).filter(f"row_no <= {validation_row_expr}")
    role_expr = f"IF(row_no = {validation_row_expr}, 'validate', 'train') AS fold_role"
    return folds_df.selectExpr(
        *map(quoted, keys), "fold", quoted(time_col), "row_no", role_expr
    )


def build_contiguous_folds(
    df: DataFrame,
    n_folds: int = 5,
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Split each series into contiguous folds. If the rows do not divide evenly, the first folds get one extra row."""
    numbered_df = _add_row_numbers(df, keys, time_col).filter(f"n_rows >= {n_folds}")
    folds_df = numbered_df.selectExpr(
        "*", f"ntile({n_folds}) {over(keys, quoted(time_col))} - 1 AS fold"
    )
    fold_size_expr = (
        f"int(n_rows div {n_folds}) + IF(fold < n_rows % {n_folds}, 1, 0) AS fold_size"
    )
    return folds_df.selectExpr(*map(quoted, (*keys, time_col)), "fold", fold_size_expr)
