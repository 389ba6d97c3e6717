"""Operators on tables with at most one row per key and day.

Daily granularity limits each series to a few thousand rows regardless of table size, so a window partitioned by
key is safe, and chained operators share one shuffle. For unbounded series, such as intraday readings, use
``operators.running``. With no keys, the whole table is treated as one series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidecast.functions.clock import month_end, month_number
from tidecast.functions.numeric import finite_or_null, percent_change, stable_mean
from tidecast.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    column_list,
    with_columns,
    literal,
    over,
    quoted,
    aggregate_by,
)
from tidecast.schemas import DATE_COL, SERIES_COL

DEFAULT_LAGS = (3, 6, 9, 12)
MONTHS_PER_PERIOD = {"month": 1, "year": 12}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return with_columns(
        df,
        {
            name: finite_or_null(quoted(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        },
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default). Infinite values are kept."""
    return df.dropna(subset=None if columns is None else list(columns))


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Fill nulls with the last non-null value in the series. Leading nulls remain null."""
    window = over(keys, quoted(time_col), ROWS_THROUGH_CURRENT)
    return with_columns(
        df, {name: f"last({quoted(name)}, true) {window}" for name in columns}
    )


def add_pct_changes(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Add ``<column>_change``, the percent change from the last non-null value. A missing value counts as no change."""
    window = over(keys, quoted(time_col), ROWS_BEFORE_CURRENT)
    previous_cols = {name: quoted(f"previous_{name}") for name in columns}
    with_previous_df = df.selectExpr(
        "*",
        *(
            f"last({quoted(name)}, true) {window} AS {previous_cols[name]}"
            for name in columns
        ),
    )
    change_exprs = (
        f"{percent_change(quoted(name), previous_cols[name])} AS {quoted(f'{name}_change')}"
        for name in columns
    )
    return with_previous_df.selectExpr(*map(quoted, df.columns), *change_exprs)


def lag_name(column: str, lag: int) -> str:
    return f"{column}_lag_{lag}"


def add_lags(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = DEFAULT_LAGS,
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Add ``<column>_lag_<n>``, the value ``n`` rows earlier. Lags count rows, not days or months."""
    window = over(keys, quoted(time_col))
    lag_exprs = (
        f"lag({quoted(name)}, {n}) {window} AS {quoted(lag_name(name, n))}"
        for name in columns
        for n in lags
    )
    return df.selectExpr("*", *lag_exprs)


def lead_target(
    df: DataFrame,
    target: str,
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
    keep_current: bool = False,
) -> DataFrame:
    """Replace ``target`` with ``<target>_next``, its value in the next row (null in the last row of a series)."""
    labelled_df = df.selectExpr(
        "*",
        f"lead({quoted(target)}) {over(keys, quoted(time_col))} AS {quoted(f'{target}_next')}",
    )
    return labelled_df if keep_current else labelled_df.drop(target)


def resample(
    df: DataFrame,
    columns: Sequence[str],
    frequency: str = "month",
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Resample to monthly or yearly means, dated on the period's last day, with the row count in ``n_days``.

    Missing periods within a series get a row of nulls. Each observed period is exploded to cover the gap that
    follows it, which avoids a join against a calendar table.
    """
    if frequency not in MONTHS_PER_PERIOD:
        raise ValueError(
            f"frequency must be one of {sorted(MONTHS_PER_PERIOD)}, not {frequency!r}"
        )
    months = MONTHS_PER_PERIOD[frequency]
    with_period_df = df.selectExpr(
        "*", f"int({month_number(quoted(time_col))} div {months}) AS observed"
    )
    means_df = aggregate_by(
        with_period_df,
        [*keys, "observed"],
        {"n_days": "count(*)"} | {name: stable_mean(quoted(name)) for name in columns},
    )
    ranges_df = means_df.selectExpr(
        "*",
        f"coalesce(lead(observed) {over(keys, 'observed')} - 1, observed) AS gap_end",
    )
    return ranges_df.selectExpr(
        "*", "explode(sequence(observed, gap_end)) AS period"
    ).selectExpr(
        *map(quoted, keys),
        f"{month_end(f'(period + 1) * {months} - 1')} AS {quoted(time_col)}",
        "IF(period = observed, n_days, 0) AS n_days",
        *(
            f"IF(period = observed, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in columns
        ),
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str] = (SERIES_COL,),
    order: Sequence[str] = (DATE_COL,),
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order``, plus optional ``aggregates`` over all rows for that key.

    Partial aggregation runs before the shuffle, so this is also safe for keys with any number of rows.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = aggregate_by(
        df,
        keys,
        {
            "newest": f"max(struct({column_list([*order, *value_cols])}))",
            **(aggregates or {}),
        },
    )
    select_exprs = (
        quoted(name) if name in keys else f"newest.{quoted(name)}"
        for name in df.columns
    )
    return latest_df.filter("newest IS NOT NULL").selectExpr(
        *select_exprs, *map(quoted, aggregates or ())
    )


def tail_rows(
    df: DataFrame,
    num_rows: int,
    keys: Sequence[str] = (SERIES_COL,),
    time_col: str = DATE_COL,
) -> DataFrame:
    """Return the last ``num_rows`` rows of each series."""
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(keys, f'{quoted(time_col)} DESC')} AS from_end"
    )
    return ranked_df.filter(f"from_end <= {num_rows}").drop("from_end")


def get_series_date_range(
    df: DataFrame, keys: Sequence[str] = (SERIES_COL,), time_col: str = DATE_COL
) -> DataFrame:
    """Return the first and last date of each series."""
    return aggregate_by(
        df,
        keys,
        {
            "first_date": f"min({quoted(time_col)})",
            "last_date": f"max({quoted(time_col)})",
        },
    )


def to_long(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` (cast to double), keeping ``id_cols``.

    Unlike ``DataFrame.unpivot``, the ``stack`` generator preserves the input partitioning, so aggregating by
    series and feature needs no extra shuffle.
    """
    stack_args = ", ".join(
        f"{literal(name)}, double({quoted(name)})" for name in columns
    )
    return df.selectExpr(
        *map(quoted, id_cols),
        f"stack({len(columns)}, {stack_args}) AS (feature, value)",
    )
