"""Column names and schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

Schema = dict[str, str]

SERIES_COL = "series_id"
DATE_COL = "trade_date"
MONTH_COL = "month"
DAY_KEY = (SERIES_COL, DATE_COL)
FILE_KEY = (SERIES_COL, "file_name")
POLL_KEY = (SERIES_COL, "polled_at")

MARKETS = ("spot", "futures")
BAR_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
PRICE_TYPES: Schema = {
    f"{market}_{field}": "bigint" if field == "volume" else "double"
    for market in MARKETS
    for field in BAR_FIELDS
}
PRICE_MEASURES = tuple(PRICE_TYPES)
MACRO_MEASURES = ("fed_rate", "sp500_index", "vix_index", "dxy_index")
MARKET_MEASURES = (
    "funding_rate",
    "open_interest",
    "leverage_ratio",
    "fear_greed_value",
    "usdt_supply",
    "usdt_market_cap",
)
SNAPSHOT_MEASURES = ("spot_price", *MARKET_MEASURES)


def double_fields(names: Iterable[str]) -> Schema:
    return dict.fromkeys(names, "double")


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


SERIES_DAY_SCHEMA: Schema = {SERIES_COL: "bigint", DATE_COL: "date"}

INPUT_SCHEMAS: dict[str, Schema] = {
    "snapshot_files": {
        SERIES_COL: "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "payload": "string",
    },
    "api_responses": {
        "response_id": "bigint",
        SERIES_COL: "bigint",
        "polled_at": "timestamp",
        "feed": "string",
        "http_status": "int",
        "payload": "string",
    },
    "price_bars": {
        "bar_id": "bigint",
        SERIES_COL: "bigint",
        "market": "string",
        "bar_date": "date",
        **double_fields(["open_price", "high_price", "low_price", "close_price"]),
        "volume": "bigint",
        "fetched_at": "timestamp",
    },
    "indicator_quotes": {
        "quote_id": "bigint",
        "symbol": "string",
        "quoted_at": "timestamp_ntz",
        "tz_name": "string",
        "quote_value": "double",
        "fetched_at": "timestamp",
    },
    "price_history": SERIES_DAY_SCHEMA | PRICE_TYPES,
    "macro_metrics": {DATE_COL: "date"} | double_fields(MACRO_MEASURES),
    "market_metrics": SERIES_DAY_SCHEMA | double_fields(MARKET_MEASURES),
    "feature_sets": {
        SERIES_COL: "bigint",
        "file_name": "string",
        "x_cols": "array<string>",
        "y_col": "string",
        "time_col": "string",
    },
    "training_runs": {
        "run_id": "bigint",
        SERIES_COL: "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "train_value": "int",
        "train_unit": "string",
        "test_value": "int",
        "test_unit": "string",
        "delay_one_month": "boolean",
        "model_list": "array<string>",
        "validation_method": "string",
        "n_splits": "int",
        "bagging_n": "int",
        "bagging_fraction": "double",
        "prediction_month": "string",
        "predicted_change": "double",
        "trials": "array<struct<trial: int, model_family: string, params: string>>",
        "importances": "array<struct<bag_member: int, feature: string, importance: double>>",
    },
    "run_predictions": {
        "run_id": "bigint",
        "split_name": "string",
        "trial": "int",
        "fold": "int",
        DATE_COL: "date",
        **double_fields(["y_true", "y_pred"]),
    },
    "metric_samples": {
        SERIES_COL: "bigint",
        "metric": "string",
        "feature_name": "string",
        "sampled_at": "timestamp",
        "metric_value": "double",
        "received_at": "timestamp",
    },
    "alert_rules": {
        "alert_name": "string",
        "metric": "string",
        "comparison": "string",
        "threshold": "double",
        "window_s": "int",
        "for_s": "int",
        "max_age_s": "int",
        "severity": "string",
        "headline": "string",
    },
}
