import os
import time
import tracemalloc
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import EPOCH, parse_date, snapshot, collect_sorted_rows
from tidecast.sources import catalog, listing
from tidecast.streaming import runner
from tidecast.streaming.snapshots import start_daily_means_stream

SNAPSHOT_JSON = snapshot("")[3]


def write_landing_file(landing_dir, folder, name, text=""):
    path = landing_dir / "snapshot_files" / str(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return path


def test_reads_full_content_of_every_file_in_series_folders(inputs, landing):
    files = [
        (-3, "a b%20ü.json", SNAPSHOT_JSON),
        (1, ".hidden", "x\r\n" * 99_999),
        (1, "_empty", ""),
        (2**62, "c.gz", "é"),
    ]
    for file in [
        *files,
        ("notes", "d", "x"),
        (2**64, "e", "x"),
        ("1/nested", "f", "x"),
        ("", "7", "x"),
    ]:
        write_landing_file(landing, *file)
    assert (
        collect_sorted_rows(
            inputs.read("snapshot_files"), "series_id", "file_name", "payload"
        )
        == files
    )


def test_large_folder_listing_is_paginated_with_bounded_memory(landing):
    for index in range(5000):
        write_landing_file(landing, 1, f"{index:0200d}")
    options = {
        "uri": (landing / "snapshot_files").as_uri(),
        "shards": "1",
        "page_files": "100",
    }
    reader = listing.FileListingDataSource(options).reader(None)
    tracemalloc.start()
    page_sizes = [len(page) for page in reader.read(*reader.partitions())]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == [100] * 50 and peak_bytes < 5000 * 200 / 4


def test_s3_listing_reads_all_pages():
    # Stubbed S3 responses.
    pages = [
        {
            "Contents": [
                {"Key": "in/1/", "LastModified": EPOCH},
                {"Key": "in/1/_a", "LastModified": EPOCH},
            ]
        },
        {"CommonPrefixes": [{"Prefix": "in/1/old/"}]},
    ]
    captured_request = {}
    paginator = SimpleNamespace(
        paginate=lambda **request: captured_request.update(request) or pages
    )
    entries = listing.list_s3_entries(
        SimpleNamespace(get_paginator=lambda _: paginator), "feeds/in/1"
    )
    assert [entry[:3] for entry in entries] == [
        ("_a", True, int(EPOCH.timestamp()) * 10**9),
        ("old", False, 0),
    ]
    assert captured_request == {"Bucket": "feeds", "Prefix": "in/1/", "Delimiter": "/"}


def test_restarted_stream_delivers_each_file_once_including_moved_file_with_old_mtime(
    inputs, landing, warehouse
):
    def process_available_files(select_expr="file_name"):
        def collect_batch(batch_df):
            delivered.extend(sorted(batch_df.selectExpr(select_expr).collect()))

        delivered = []
        files_df = inputs.stream("snapshot_files", settle_seconds=0.1)
        runner.start(
            warehouse, "names", files_df, collect_batch, None
        ).awaitTermination()
        return delivered

    write_landing_file(landing, 1, "first")
    staged_file = write_landing_file(landing, "elsewhere", "moved")
    os.utime(staged_file, (0, 0))
    assert process_available_files() == [("first",)]
    second_file = write_landing_file(landing, 2, "_second")
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available_files("raise_error('stopped')")
    staged_file.rename(second_file.with_name("moved"))
    assert process_available_files() == [("_second",), ("moved",)]


def test_running_stream_picks_up_new_empty_and_hidden_files(inputs, landing, warehouse):
    def wait_for_rows(expected_counts, expected_reasons):
        column_by_table = {
            catalog.SNAPSHOT_MEANS: "n_snapshots",
            catalog.SNAPSHOT_QUARANTINE: "reason",
        }
        while [
            collect_sorted_rows(warehouse[spec].read(), column)
            for spec, column in column_by_table.items()
        ] != [expected_counts, expected_reasons]:
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    write_landing_file(landing, 1, "20250301_x_data_1.json", SNAPSHOT_JSON)
    files_df = inputs.stream("snapshot_files", settle_seconds=0.1)
    deadline = time.monotonic() + 180
    query = start_daily_means_stream(
        warehouse, files_df, lambda: parse_date("2025-03-02"), every="1 second"
    )
    try:
        wait_for_rows([(1,)], [])
        for name, text in (
            ("20250301_x_data_2.json", SNAPSHOT_JSON),
            ("_late.json", SNAPSHOT_JSON),
            ("empty.json", ""),
        ):
            write_landing_file(landing, 1, name, text)
        wait_for_rows([(3,)], [("empty",)])
    finally:
        query.stop()
