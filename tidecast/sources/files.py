"""Executor-side file access for reading files that Spark's built-in readers skip and detecting missing columns."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws

from tidecast.functions.sql import literal, literal_list
from tidecast.schemas import FILE_KEY, SERIES_COL, Schema
from tidecast.session import materialize
from tidecast.sources.filesystem import open_store
from tidecast.sources.listing import register_listing_source

Materializer = Callable[[DataFrame], DataFrame]


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Parse the series ID from each folder name and repartition by file key to avoid skew from large series."""
    files_df = listing_df.selectExpr(
        "*", f"try_cast(folder AS bigint) AS {SERIES_COL}"
    ).filter(f"{SERIES_COL} IS NOT NULL")
    return files_df.repartition(
        int(listing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *FILE_KEY
    )


def _with_payload(files_df: DataFrame, uri: str) -> DataFrame:
    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        filesystem, root = open_store(uri)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    content_df = files_df.withColumn(
        "content", read_contents(concat_ws("/", "folder", "file_name"))
    )
    return content_df.selectExpr(
        *FILE_KEY, "landed_at", "make_valid_utf8(string(content)) AS payload"
    )


def read_documents(
    spark: SparkSession,
    uri: str,
    since: datetime | None = None,
    freeze: Materializer = materialize,
) -> DataFrame:
    """Read each ``<uri>/<series_id>/<file_name>`` file as a ``snapshot_files`` row, regardless of name or size.

    The listing is materialized with ``freeze``, and a file is opened only if a query needs its ``payload``. Payloads
    are left unparsed so that malformed documents can be quarantined as written.
    """
    listing_df = spark.read.load(**register_listing_source(spark, uri)).filter(
        f"landed_at >= {literal(since)}" if since else "true"
    )
    return _with_payload(freeze(_repartition_listing(listing_df)), uri)


def stream_documents(spark: SparkSession, uri: str, settle_seconds: float) -> DataFrame:
    """Stream the rows of ``read_documents``, emitting each file once on arrival and again if it is modified."""
    return _with_payload(
        _repartition_listing(
            spark.readStream.load(**register_listing_source(spark, uri, settle_seconds))
        ),
        uri,
    )


def require_columns_in_every_file(
    spark: SparkSession, path: str, columns: Schema
) -> None:
    """Raise ``ValueError`` if any Parquet file is missing a required column.

    Executors read only the file footers, and the error reports a single invalid file.
    """

    @arrow_udf("array<string>")
    def read_column_names(uris: pa.Array) -> pa.Array:
        locations = map(open_store, uris.to_pylist())
        return pa.array(
            [
                pq.read_schema(file_path, filesystem=filesystem).names
                for filesystem, file_path in locations
            ],
            pa.list_(pa.string()),
        )

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS uri")
    )
    missing_cols_expr = (
        f"array_except(array({literal_list(columns)}), names) AS lacking"
    )
    missing_cols_df = files_df.withColumn("names", read_column_names("uri")).selectExpr(
        "uri", missing_cols_expr
    )
    (worst_file,) = missing_cols_df.selectExpr(
        "max(struct(size(lacking), uri, lacking))"
    ).first()
    if worst_file and worst_file.lacking:
        raise ValueError(
            f"{unquote(worst_file.uri)} lacks the columns {', '.join(worst_file.lacking)}"
        )
