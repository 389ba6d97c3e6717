"""Decode intraday JSON snapshots and aggregate them into daily means and latest values.

A snapshot file may be listed more than once. Deduplication runs after decoding, so the shuffle moves a few typed
columns instead of whole documents, and each task drops its local duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidecast.functions.clock import parse_timestamp_date, to_local_time
from tidecast.functions.documents import extract_complete_json, parse_wrapped_json
from tidecast.functions.market import classify_sentiment
from tidecast.functions.numeric import parse_decimal
from tidecast.functions.periods import ONE_DAY
from tidecast.functions.sql import with_columns, literal, aggregate_by
from tidecast.operators.running import add_running_aggregates, add_range_blocks
from tidecast.operators.timeseries import get_latest_rows
from tidecast.schemas import (
    DATE_COL,
    DAY_KEY,
    FILE_KEY,
    MARKET_MEASURES,
    SERIES_COL,
    SNAPSHOT_MEASURES,
)
from tidecast.session import broadcast_if_small, materialize

# Maps each document field to the columns derived from it. Numeric fields are declared as strings because feeds
# send both quoted and unquoted numbers.
_DOCUMENT_FIELDS = {
    "spot_price: string": {"spot_price"},
    "funding_rate: struct<fundingRate: string>": {"funding_rate"},
    "open_interest: string": {"open_interest"},
    "leverage_ratio: string": {"leverage_ratio"},
    "fear_greed_index: struct<value: string, value_classification: string>": {
        "fear_greed_value",
        "fear_greed_cls",
    },
    "usdt_supply: struct<symbol: string, circulating_supply: string, market_cap: string>": {
        "usdt_supply",
        "usdt_market_cap",
    },
}

# A zero in a top-level field indicates a failed feed. Zeros in nested fields are valid readings.
ZERO_AS_NULL_COLUMNS = ("spot_price", "open_interest", "leverage_ratio")

READING_COLUMNS = (
    "local_time",
    DATE_COL,
    "spot_price",
    "funding_rate",
    "open_interest",
    "leverage_ratio",
    "fear_greed_value",
    "fear_greed_cls",
    "usdt_supply",
    "usdt_market_cap",
)

GAUGE_SOURCES = {
    "price_usdt": "spot_price",
    "fear_greed_value": "fear_greed_value",
    "funding_rate": "funding_rate",
    "leverage_ratio": "leverage_ratio",
}

HAS_DATE_PREFIX = "startswith(file_name, '2')"
# Nine characters are enough for any string comparison with an eight-character yyyyMMdd date.
FILE_DAY_SQL = "left(substring_index(file_name, '_', 1), 9)"
IS_LATE = f"date({to_local_time('landed_at')}) > {DATE_COL}"

# Each reading's contribution to the daily totals.
_TOTAL_EXPRESSIONS = {
    "n_snapshots": "1",
    "n_late": f"IF({IS_LATE}, 1, 0)",
    **{f"n_{name}": f"IF({name} IS NULL, 0, 1)" for name in MARKET_MEASURES},
    **{f"sum_{name}": name for name in MARKET_MEASURES},
}
TOTAL_TYPES = {
    name: "double" if name.startswith("sum_") else "bigint"
    for name in _TOTAL_EXPRESSIONS
}

_NUMBERED_FILE_PATTERN = r"(?s)\A[0-9]{8}_.*_[0-9]{1,18}\.json\z"
_FILE_ORDER = ("file_day", "seq", "file_name")


def build_document_schema(columns: Sequence[str] = READING_COLUMNS) -> str:
    """Build the document schema with only the fields needed for ``columns``, so the parser skips the rest."""
    required_fields = [
        field
        for field, derived_columns in _DOCUMENT_FIELDS.items()
        if not derived_columns.isdisjoint(columns)
    ]
    return f"struct<{', '.join(['timestamp: string', *required_fields])}>"


def document_field_exprs(document_col: str) -> dict[str, str]:
    """Return SQL expressions that extract typed fields from a parsed document. Invalid fields become null."""
    return {
        "local_time": f"{document_col}.timestamp",
        "spot_price": parse_decimal(f"{document_col}.spot_price"),
        "funding_rate": parse_decimal(f"{document_col}.funding_rate.fundingRate"),
        "open_interest": parse_decimal(f"{document_col}.open_interest"),
        "leverage_ratio": parse_decimal(f"{document_col}.leverage_ratio"),
        "fear_greed_value": f"try_cast({document_col}.fear_greed_index.value AS int)",
        "fear_greed_cls": f"{document_col}.fear_greed_index.value_classification",
        "usdt_symbol": f"{document_col}.usdt_supply.symbol",
        "usdt_supply": parse_decimal(f"{document_col}.usdt_supply.circulating_supply"),
        "usdt_market_cap": parse_decimal(f"{document_col}.usdt_supply.market_cap"),
    }


def decode(files: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Parse each listed file into readings. Invalid files get a rejection ``reason`` and keep their raw ``payload``."""
    schema = build_document_schema(columns)
    # The explode stops Catalyst from inlining the JSON parse into every downstream filter.
    parsed_df = files.selectExpr(
        "*", f"explode(array({parse_wrapped_json('payload', schema)})) AS parsed"
    )
    documents_df = parsed_df.selectExpr(
        "*", f"{extract_complete_json('parsed', 'payload', schema)} AS document"
    )
    dated_df = documents_df.selectExpr(
        "*", f"{parse_timestamp_date('document.timestamp')} AS {DATE_COL}"
    )
    field_exprs = document_field_exprs("document")
    decoded_df = dated_df.selectExpr(
        *FILE_KEY,
        "landed_at",
        rf"""CASE
            WHEN {DATE_COL} IS NOT NULL THEN NULL
            WHEN payload IS NULL OR btrim(payload, ' \t\r\n') = '' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN document.timestamp IS NULL THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason""",
        f"IF({DATE_COL} IS NULL, payload, NULL) AS payload",
        DATE_COL,
        *(f"{field_exprs[name]} AS {name}" for name in columns if name != DATE_COL),
    )
    return with_columns(
        decoded_df,
        {
            name: f"IF({name} = 0, NULL, {name})"
            for name in ZERO_AS_NULL_COLUMNS
            if name in columns
        },
    )


def select_valid_records(
    decoded_df: DataFrame, columns: Sequence[str] = ("landed_at", *READING_COLUMNS)
) -> DataFrame:
    return decoded_df.filter(f"{DATE_COL} IS NOT NULL").selectExpr(*FILE_KEY, *columns)


def select_rejected_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(f"{DATE_COL} IS NULL").selectExpr(
        *FILE_KEY, "landed_at", "reason", "payload"
    )


def flatten(files: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Return one row per distinct valid file. Only the requested ``columns`` are parsed and shuffled."""
    return select_valid_records(decode(files, columns), columns).distinct()


def is_day_closed(file_day_expr: str, as_of: date) -> str:
    return f"{file_day_expr} <= '{as_of - ONE_DAY:%Y%m%d}'"


def filter_closed_files(files: DataFrame, as_of: date) -> DataFrame:
    """Keep files whose date prefix is before ``as_of``. The current, incomplete day is left for a later run."""
    return files.filter(f"{HAS_DATE_PREFIX} AND {is_day_closed(FILE_DAY_SQL, as_of)}")


def compute_daily_means(readings_df: DataFrame) -> DataFrame:
    """Compute means per series and day, and classify the mean sentiment."""
    mean_exprs = {name: f"avg({name})" for name in MARKET_MEASURES}
    daily_df = aggregate_by(
        readings_df, DAY_KEY, {"n_snapshots": "count(*)", **mean_exprs}
    )
    return daily_df.selectExpr("*", f"{classify_sentiment()} AS fear_greed_cls")


def add_to_totals(totals_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add new readings to the sums and counts per series and day, keeping the highest ``load_number``."""
    increment_exprs = (
        f"CAST({expr} AS {TOTAL_TYPES[name]}) AS {name}"
        for name, expr in _TOTAL_EXPRESSIONS.items()
    )
    combined_df = totals_df.unionByName(
        readings_df.selectExpr(*DAY_KEY, "load_number", *increment_exprs)
    )
    return aggregate_by(
        combined_df,
        DAY_KEY,
        {name: f"sum({name})" for name in _TOTAL_EXPRESSIONS}
        | {"load_number": "max(load_number)"},
    )


def compute_means_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive the ``compute_daily_means`` output from totals, plus ``n_late``, the count of files that landed after their day."""
    mean_exprs = (
        f"try_divide(sum_{name}, n_{name}) AS {name}" for name in MARKET_MEASURES
    )
    daily_df = totals_df.selectExpr(*DAY_KEY, "n_snapshots", "n_late", *mean_exprs)
    return daily_df.selectExpr("*", f"{classify_sentiment()} AS fear_greed_cls")


def get_latest_readings(
    files: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Return each series' latest valid file, by the date and then the sequence number in its name. Supports streaming."""
    readings_df = select_valid_records(
        decode(files.filter(f"file_name RLIKE r'{_NUMBERED_FILE_PATTERN}'"), columns),
        columns,
    )
    sequenced_df = readings_df.selectExpr(
        *FILE_KEY,
        "left(file_name, 8) AS file_day",
        "try_cast(substring_index(substring_index(file_name, '_', -1), '.', 1) AS bigint) AS seq",
        *columns,
    )
    return get_latest_rows(sequenced_df, order=_FILE_ORDER)


def get_latest_stored_readings(files: DataFrame) -> DataFrame:
    """Run ``get_latest_readings`` on a stored listing, parsing only each series' latest day by file name.

    Falls back to older files only for series that have no valid file on that day.
    """
    dated_files_df = files.filter(
        f"file_name RLIKE r'{_NUMBERED_FILE_PATTERN}'"
    ).selectExpr("*", "left(file_name, 8) AS file_day")
    latest_days_df = materialize(
        aggregate_by(dated_files_df, [SERIES_COL], {"file_day": "max(file_day)"})
    )
    latest_df = materialize(
        get_latest_readings(
            dated_files_df.join(
                broadcast_if_small(latest_days_df), latest_days_df.columns, "semi"
            )
        )
    )
    missing_series_df = materialize(latest_days_df.join(latest_df, SERIES_COL, "anti"))
    if missing_series_df.isEmpty():
        return latest_df
    return latest_df.unionByName(
        get_latest_readings(
            dated_files_df.join(
                broadcast_if_small(missing_series_df), SERIES_COL, "semi"
            )
        )
    )


def market_gauges(latest_df: DataFrame) -> DataFrame:
    """Build four gauges per series from its latest readings. Missing readings default to 0, never to an older value."""
    stack_args = ", ".join(
        f"{literal(metric)}, coalesce(double({column}), 0D)"
        for metric, column in GAUGE_SOURCES.items()
    )
    return latest_df.selectExpr(
        SERIES_COL,
        f"stack({len(GAUGE_SOURCES)}, {stack_args}) AS (metric, metric_value)",
        "file_name",
    )


def forward_fill_readings(
    readings_df: DataFrame, columns: Sequence[str] = SNAPSHOT_MEASURES
) -> DataFrame:
    """Forward-fill the nulls left by failed polls. Long series are split evenly across tasks to avoid skew."""
    order_by = ["local_time", "file_name"]
    bucketed_df = add_range_blocks(readings_df, [SERIES_COL], order_by)
    fill_aggs = {name: ("last", name) for name in columns}
    return add_running_aggregates(
        bucketed_df, [SERIES_COL], order_by, fill_aggs, keep_tasks=True
    ).drop("block")
