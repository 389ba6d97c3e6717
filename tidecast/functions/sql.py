"""Literals, window clauses and DataFrame helpers for expressions written as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidecast.schemas import Schema, to_ddl

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(value: str | bool | float | date | datetime | None) -> str:
    """Render a Python value as a SQL literal. A ``datetime`` must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(
                f"{value} has no time zone, so it does not name an instant"
            )
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literal_list(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def over(partition_cols: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause. ``partition_cols`` are column names and ``order_by`` is a SQL fragment."""
    partition_clause = (
        f"PARTITION BY {column_list(partition_cols)}" if partition_cols else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    projection = dict.fromkeys(df.columns) | dict(expressions)
    return df.selectExpr(
        *(
            f"{sql} AS {quoted(name)}" if sql else quoted(name)
            for name, sql in projection.items()
        )
    )


def aggregate_by(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*map(quoted, keys)).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    condition = expr(
        " AND ".join(f"l.{quoted(key)} <=> r.{quoted(key)}" for key in keys)
    )
    joined_df = left.alias("l").join(right.alias("r"), condition, how)
    right_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in right.columns if name not in keys]
    )
    return joined_df.selectExpr("l.*", *(f"r.{quoted(name)}" for name in right_cols))


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{description} lacks the columns {', '.join(missing_cols)}")


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds them in the plan, so no Python worker is needed."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, map(list, columns)))), to_ddl(schema)
    )
