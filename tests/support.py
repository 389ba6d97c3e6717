"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.queries import sql
from tidecast.schemas import INPUT_SCHEMAS, to_ddl

NAN, INF = math.nan, math.inf
EPOCH = datetime(2025, 3, 1, tzinfo=UTC)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or input table name. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(
            to_ddl(INPUT_SCHEMAS[schema]) if schema in INPUT_SCHEMAS else schema
        )
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_input_file(
    input_dir: Path, name: str, rows: pa.Table | Iterable[Sequence | dict]
) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _normalize_for_comparison(
    data: DataFrame | pa.Table,
) -> tuple[dict[str, str], list[tuple]]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: table[name] for name in sorted(table.column_names)}
    for name, column in columns.items():
        if pa.types.is_timestamp(column.type):
            columns[name] = column.cast(pa.timestamp("us", "UTC"))
    column_types = {
        name: "list" if pa.types.is_list(column.type) else str(column.type)
        for name, column in columns.items()
    }
    return column_types, sorted(
        zip(*(column.to_pylist() for column in columns.values())), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order. Floats are compared to eight significant digits."""
    (actual_types, actual_rows), (expected_types, expected_rows) = (
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
    )
    assert actual_types == expected_types, set(actual_types.items()) ^ set(
        expected_types.items()
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, pair in zip(actual_types, zip(actual_row, expected_row))
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"{differences} in {dict(zip(actual_types, actual_row))}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_duckdb_statement(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the library's DuckDB statements and return the result as a pandas DataFrame."""
    return (
        connect_duckdb(data_dir)
        .sql(sql.build_statement(name))
        .to_arrow_table()
        .to_pandas()
    )


def snapshot(
    name: str,
    stamp: str = "2025/03/01 09:00:00",
    series: int = 1,
    landed: datetime = EPOCH,
    **fields,
) -> tuple:
    """Build a ``snapshot_files`` row containing a multi-line JSON document."""
    return series, name, landed, json.dumps({"timestamp": stamp, **fields}, indent=4)
