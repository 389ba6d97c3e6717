from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    parse_date,
    append_input_file,
    snapshot,
    collect_sorted_rows,
)
from tidecast.queries import daily, snapshots, streams
from tidecast.session import new_scratch_dir, get_shared_dir
from tidecast.sources.inputs import InputReader


def test_missing_table_or_column_raises(inputs, landing, small_dir):
    with pytest.raises(FileNotFoundError, match="price_bars"):
        inputs.read("price_bars")
    append_input_file(
        landing,
        "price_bars",
        pq.read_table(f"{small_dir}/price_bars.parquet").drop_columns("close_price"),
    )
    with pytest.raises(ValueError, match="close_price"):
        inputs.read("price_bars")


def test_rejects_file_with_missing_column_but_accepts_all_null_column(
    inputs, landing, small_dir
):
    bars = pq.read_table(f"{small_dir}/price_bars.parquet")
    append_input_file(landing, "price_bars", bars)
    append_input_file(
        landing, "price_bars", [row | {"volume": None} for row in bars.to_pylist()]
    )
    assert inputs.read("price_bars").count() == 2 * bars.num_rows
    append_input_file(landing, "price_bars", bars.drop_columns("volume"))
    with pytest.raises(ValueError, match="part-0002.parquet lacks the columns volume"):
        inputs.read("price_bars")


def test_schema_validation_job_count_is_independent_of_file_count(
    spark, inputs, landing
):
    job_counts = []
    quote = create_arrow_table("indicator_quotes", [{"quote_id": 1, "symbol": "DFF"}])
    for num_new_files in (2, 198):
        for _ in range(num_new_files):
            append_input_file(landing, "indicator_quotes", quote)
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"downloads-{num_new_files}"
        )
        inputs.read("indicator_quotes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"downloads-{num_new_files}"
                )
            )
        )
    assert job_counts[0] == job_counts[1] <= 3


def test_empty_directory_reads_as_empty_table(inputs, landing):
    (landing / "price_bars.parquet").mkdir(parents=True)
    assert inputs.read("price_bars").isEmpty()


def test_extra_columns_are_ignored(inputs, landing):
    schema = "note string, trade_date date, fed_rate double, sp500_index double, vix_index double, dxy_index double"
    append_input_file(
        landing,
        "macro_metrics",
        create_arrow_table(schema, [("x", parse_date("2025-01-01"), 1, 2, 3, 4)]),
    )
    assert collect_sorted_rows(inputs.read("macro_metrics")) == [
        (parse_date("2025-01-01"), 1, 2, 3, 4)
    ]


def test_reads_price_bars_from_csv(spark, landing, small_dir):
    InputReader(spark, small_dir).read("price_bars").repartition(3).write.csv(
        str(landing / "price_bars.csv"), header=True
    )
    assert_same_rows(
        daily.ohlcv_normalize(spark, str(landing)),
        daily.ohlcv_normalize(spark, small_dir),
    )


def test_reads_snapshots_stored_as_one_document_per_file(spark, landing):
    documents = [
        snapshot("20250301_x_data_1.json", spot_price=1),
        snapshot("a+b 100%.json", series=22, spot_price=2),
        # A synthetic truncated document.
        (1, "20250301_x_data_2.json", None, '{\n    "timestamp": "2025/03'),
    ]
    for series_id, file_name, _, payload in documents:
        series_dir = landing / "snapshot_files" / str(series_id)
        series_dir.mkdir(parents=True, exist_ok=True)
        (series_dir / file_name).write_text(payload)

    flattened_df = snapshots.snapshot_flatten(spark, str(landing))
    assert collect_sorted_rows(
        flattened_df, "series_id", "file_name", "spot_price"
    ) == [(1, documents[0][1], 1), (22, documents[1][1], 2)]
    assert collect_sorted_rows(
        snapshots.snapshot_rejects(spark, str(landing)), "file_name", "reason"
    ) == [(documents[2][1], "malformed")]
    assert ("price_usdt", 1) in collect_sorted_rows(
        streams.stream_latest_gauges(spark, str(landing)), "metric", "metric_value"
    )


def test_every_file_in_directory_is_flattened_or_rejected(spark, landing):
    valid_payload = snapshot("")[3]
    # The invalid documents are synthetic.
    documents = {
        (-3, "negative.json"): (valid_payload, None),
        (1, ".hidden"): (valid_payload, None),
        (1, "_draft.json.gz"): (valid_payload, None),
        (1, "closed.json"): (
            valid_payload + '],"enclosure_closed":true}junk',
            "malformed",
        ),
        (1, "empty.json"): ("", "empty"),
        (1, "reopened.json"): (valid_payload + '],"x":[', "malformed"),
    }
    for (series_id, file_name), (payload, _) in documents.items():
        (landing / "snapshot_files" / str(series_id)).mkdir(parents=True, exist_ok=True)
        (landing / "snapshot_files" / str(series_id) / file_name).write_text(payload)

    flattened_df = snapshots.snapshot_flatten(spark, str(landing)).selectExpr(
        "series_id", "file_name", "NULL"
    )
    rejected_df = snapshots.snapshot_rejects(spark, str(landing)).select(
        "series_id", "file_name", "reason"
    )
    assert collect_sorted_rows(rejected_df.union(flattened_df)) == [
        (*key, reason) for key, (_, reason) in documents.items()
    ]
    assert collect_sorted_rows(
        streams.stream_daily_mean(spark, str(landing)), "series_id", "n_snapshots"
    ) == [(-3, 1), (1, 2)]


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_scratch_dir(spark)
    second_dir = new_scratch_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
