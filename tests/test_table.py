import json
from dataclasses import asdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import NAN, parse_date, create_df, collect_sorted_rows
from tidecast.sources import catalog
from tidecast.sources.filesystem import Folder
from tidecast.sources.table import TableSpec, TableVersion, Warehouse

SCHEMA = "k int, a double, b double"
SPEC = TableSpec(
    "things",
    {"k": "int", "a": "double", "b": "double", "total": "double"},
    ["k"],
    "coalesce(k div 10, -1)",
    derived={"total": "a + b"},
    finite_only=True,
)


@pytest.fixture
def table(spark, warehouse):
    warehouse[SPEC].append(
        create_df(spark, SCHEMA, [(1, 1, 2), (11, NAN, 4), (None, 5, 6)])
    )
    return warehouse[SPEC]


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert warehouse[SPEC].read().dtypes == list(SPEC.columns.items())
    assert warehouse[SPEC].read().isEmpty()


def test_upsert_overwrites_only_the_supplied_columns(spark, table):
    for _ in range(2):
        table.upsert(
            create_df(spark, "k int, a double", [(1, None), (2, 5), (None, 0)])
        )
        assert collect_sorted_rows(table.read()) == [
            (None, 0, 6, 6),
            (1, None, 2, None),
            (2, 5, None, None),
            (11, None, 4, None),
        ]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = table.read(["1"]).inputFiles()
    pre_upsert_df = table.read()
    table.upsert(create_df(spark, SCHEMA, [(1, 7, 7)]))
    assert table.read(["1"]).inputFiles() == files_before
    assert (1, 1, 2, 3) in collect_sorted_rows(pre_upsert_df)
    assert [Path(folder).name for folder in table.retired_folders()] == ["part=0"]


def test_empty_batch_is_a_noop(spark, table):
    files_before = sorted(table.read().inputFiles())
    table.upsert(create_df(spark, SCHEMA, []))
    table.insert_new(create_df(spark, SCHEMA, []))
    assert sorted(table.read().inputFiles()) == files_before


def test_insert_skips_existing_keys(spark, table):
    table.insert_new(create_df(spark, SCHEMA, [(1, 9, 9), (None, 9, 9), (3, 9, 9)]))
    assert collect_sorted_rows(table.read(), "k", "b") == [
        (None, 6),
        (1, 2),
        (3, 9),
        (11, 4),
    ]


def test_replace_groups_deletes_groups_without_new_rows(spark, table):
    table.replace_groups(
        create_df(spark, "k int", [(1,), (11,)]), create_df(spark, SCHEMA, [(1, 0, 0)])
    )
    assert collect_sorted_rows(table.read(), "k", "b") == [(None, 6), (1, 0)]
    assert table.partitions() == ["-1", "0"]


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = spark.range(20).selectExpr(
        "id AS k", "IF(id = 15, raise_error('stopped'), 1D) AS a"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_partitions(table.partitions(), failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_write_conflict_fails_without_overwriting_concurrent_commit(spark, table):
    def commit_concurrent_upsert(existing_df):
        table.upsert(create_df(spark, SCHEMA, [(2, 0, 0)]))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(["0"], commit_concurrent_upsert)
    assert collect_sorted_rows(table.read(["0"]), "k") == [(1,), (2,)]


def test_resolves_latest_table_version(spark, warehouse):
    folder = Folder(spark, f"{warehouse.path}/{SPEC.name}")
    for version in range(1, 20):
        folder.publish_text(
            f"versions/{version:010d}.json",
            json.dumps(asdict(TableVersion(version, "k", {}))),
        )
        assert warehouse[SPEC].version().number == version
    with pytest.raises(FileExistsError):
        folder.publish_text("versions/0000000019.json", "{}")


def test_partition_is_compacted_after_max_appends(spark, table, monkeypatch):
    monkeypatch.setattr("tidecast.sources.table.MAX_APPENDS", 2)
    for key in (2, 3):
        table.append(create_df(spark, SCHEMA, [(key, 0, 0)]))
    assert len(table.version().folders["0"]) == 1
    assert collect_sorted_rows(table.read(["0"]), "k") == [(1,), (2,), (3,)]


def test_reopened_table_keeps_original_partitioning(spark, warehouse):
    def create_prices_df(*dates):
        return create_df(
            spark,
            "series_id bigint, trade_date date",
            [(1, parse_date(date_str)) for date_str in dates],
        )

    Warehouse(spark, warehouse.path, fine_partitions=True)[catalog.PRICES].append(
        create_prices_df("2025-01-31", "2025-02-01")
    )
    reopened_table = warehouse[catalog.PRICES]
    reopened_table.upsert(create_prices_df("2025-02-01", "2025-02-28", "2025-03-01"))
    assert reopened_table.read().count() == 4
    assert reopened_table.partitions("2025-02", "2025-02") == [
        "2025-02-01",
        "2025-02-28",
    ]
    assert reopened_table.partitions("2025-02-28 09") == ["2025-02-28", "2025-03-01"]
