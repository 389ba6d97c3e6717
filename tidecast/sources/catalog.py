"""Specs for all warehouse tables maintained by the batch and streaming jobs.

In the feature selection and run tables, a null ``series_id`` represents all series combined. Tables that are
rewritten on every micro-batch are always partitioned by day or hour.
"""

from __future__ import annotations

from tidecast.functions.clock import month_label, utc_date, utc_hour
from tidecast.functions.market import premium_rate, classify_sentiment
from tidecast.models.per_series import MODEL_TYPE
from tidecast.models.signatures import SIGNATURE_TYPE
from tidecast.operators.bars import BAR_TYPE
from tidecast.operators.polls import ANSWER_TYPES, DOCUMENT_TYPE
from tidecast.operators.snapshots import TOTAL_TYPES
from tidecast.schemas import (
    DATE_COL,
    DAY_KEY,
    INPUT_SCHEMAS,
    MARKET_MEASURES,
    MARKETS,
    POLL_KEY,
    SERIES_COL,
    SERIES_DAY_SCHEMA,
    Schema,
    double_fields,
)
from tidecast.sources.table import TableSpec

RUNS_PER_PARTITION = 10_000
OPEN_ALERTS_PREFIX = "open"
OPEN_SHARDS, FINE_OPEN_SHARDS = 16, 1024

_FILE_KEY_SCHEMA: Schema = {SERIES_COL: "bigint", "file_name": "string"}
_POLL_KEY_SCHEMA: Schema = {SERIES_COL: "bigint", "polled_at": "timestamp"}
_RUN_KEY_SCHEMA: Schema = {"run_id": "bigint", SERIES_COL: "bigint"}
_LOAD_NUMBER_SCHEMA: Schema = {"load_number": "bigint"}
_DELIVERY_SCHEMA: Schema = {"landed_at": "timestamp", "run_date": "date"}
_FORECAST_SCHEMA: Schema = {
    DATE_COL: "date",
    "prediction_month": "string",
    "predicted_change": "double",
}
_GAUGE_KEY_SCHEMA: Schema = {
    SERIES_COL: "bigint",
    "metric": "string",
    "feature_name": "string",
}
_ALERT_KEY_SCHEMA: Schema = {
    "alert_name": "string",
    SERIES_COL: "bigint",
    "feature_name": "string",
    "pending_at": "timestamp",
}
_MARKET_READINGS_SCHEMA: Schema = {
    **double_fields(["spot_price", "funding_rate", "open_interest", "leverage_ratio"]),
    "fear_greed_value": "int",
    "fear_greed_cls": "string",
}
_SUPPLY_READINGS_SCHEMA = double_fields(["usdt_supply", "usdt_market_cap"])


def _utc_month_expr(timestamp_col: str) -> str:
    return month_label(utc_date(timestamp_col))


def _open_alert_shard_expr(count: int) -> str:
    return f"concat('{OPEN_ALERTS_PREFIX}-', pmod(xxhash64({SERIES_COL}), {count}))"


def _daily_table_spec(name: str, columns: Schema, **options) -> TableSpec:
    return TableSpec(
        name,
        SERIES_DAY_SCHEMA | columns,
        DAY_KEY,
        month_label(DATE_COL),
        DATE_COL,
        bucketed=True,
        **options,
    )


def _keyed_table_spec(
    name: str, keys: Schema, values: Schema, *partition_exprs: str
) -> TableSpec:
    return TableSpec(name, keys | values, tuple(keys), *partition_exprs)


def _run_table_spec(name: str, keys: Schema, values: Schema) -> TableSpec:
    return _keyed_table_spec(
        name, _RUN_KEY_SCHEMA | keys, values, f"run_id div {RUNS_PER_PARTITION}"
    )


# Daily tables.

PRICES = _daily_table_spec(
    "price_history",
    INPUT_SCHEMAS["price_history"] | {"premium_rate": "double"},
    derived={"premium_rate": premium_rate()},
    finite_only=True,
)
MARKET = _daily_table_spec(
    "market_metrics",
    INPUT_SCHEMAS["market_metrics"] | {"fear_greed_cls": "string"},
    derived={"fear_greed_cls": classify_sentiment()},
    finite_only=True,
)
MACRO = TableSpec(
    "macro_metrics", INPUT_SCHEMAS["macro_metrics"], (DATE_COL,), finite_only=True
)

# Ingestion.

COLLECTED_SNAPSHOTS = TableSpec(
    "collected_snapshots",
    _POLL_KEY_SCHEMA
    | {"file_day": "string", "seq": "bigint", "snapshot": DOCUMENT_TYPE},
    POLL_KEY,
    "file_day",
    file_format="json",
)
POLL_ANSWERS = _keyed_table_spec(
    "poll_answers", _POLL_KEY_SCHEMA, ANSWER_TYPES, utc_hour("polled_at")
)
POLL_SNAPSHOTS = _keyed_table_spec(
    "poll_snapshots",
    _POLL_KEY_SCHEMA,
    {
        "local_time": "string",
        **_MARKET_READINGS_SCHEMA,
        "usdt_symbol": "string",
        **_SUPPLY_READINGS_SCHEMA,
    },
    utc_hour("polled_at"),
)
CONSUMED_FILES = _keyed_table_spec(
    "consumed_files", _FILE_KEY_SCHEMA, _DELIVERY_SCHEMA, utc_date("landed_at")
)
SNAPSHOT_INBOX = _keyed_table_spec(
    "snapshot_inbox", _FILE_KEY_SCHEMA, _DELIVERY_SCHEMA, "run_date"
)
# Once ``file_day`` has closed, a load must scan files from ``landed_at`` onward. An empty ``file_day`` is always closed.
LOAD_MARKS = _keyed_table_spec(
    "load_marks", {"file_day": "string", "landed_at": "timestamp"}, {}
)
INGEST_LOG = _keyed_table_spec(
    "ingest_log",
    {"run_date": "date", **SERIES_DAY_SCHEMA},
    {
        "n_new": "bigint",
        "n_snapshots": "bigint",
        **double_fields(MARKET_MEASURES),
        "fear_greed_cls": "string",
    },
    "run_date",
)
READINGS = _keyed_table_spec(
    "snapshot_readings",
    _FILE_KEY_SCHEMA,
    {
        "landed_at": "timestamp",
        "local_time": "string",
        DATE_COL: "date",
        **_MARKET_READINGS_SCHEMA,
        **_SUPPLY_READINGS_SCHEMA,
        **_LOAD_NUMBER_SCHEMA,
    },
    DATE_COL,
)
READING_TOTALS = _keyed_table_spec(
    "reading_totals", SERIES_DAY_SCHEMA, TOTAL_TYPES | _LOAD_NUMBER_SCHEMA, DATE_COL
)
SNAPSHOT_MEANS = _keyed_table_spec(
    "snapshot_means",
    SERIES_DAY_SCHEMA,
    {
        "n_snapshots": "bigint",
        "n_late": "bigint",
        **double_fields(MARKET_MEASURES),
        "fear_greed_cls": "string",
    },
    DATE_COL,
)
CLOSED_DAYS = _keyed_table_spec(
    "closed_days", {DATE_COL: "date"}, {"n_punctual": "bigint"}
)
SETTLED_BARS = _keyed_table_spec(
    "settled_bars", SERIES_DAY_SCHEMA, dict.fromkeys(MARKETS, BAR_TYPE), DATE_COL
)
SNAPSHOT_QUARANTINE = _keyed_table_spec(
    "snapshot_quarantine",
    _FILE_KEY_SCHEMA,
    {"landed_at": "timestamp", "reason": "string", "payload": "string"},
    _utc_month_expr("landed_at"),
)
QUOTE_QUARANTINE = TableSpec(
    "quote_quarantine",
    INPUT_SCHEMAS["indicator_quotes"] | {"reason": "string"},
    ("quote_id",),
    month_label("quoted_at"),
)

# Feature selection and training.

FEATURE_SETS = _keyed_table_spec(
    "feature_sets",
    {SERIES_COL: "bigint", "version_date": "date"},
    {
        "x_cols": "array<string>",
        "y_col": "string",
        "time_col": "string",
        "run_id": "bigint",
    },
    month_label("version_date"),
    "version_date",
)
SCALERS = _keyed_table_spec(
    "scalers",
    {SERIES_COL: "bigint", "feature": "string"},
    double_fields(["mean", "deviation"]),
)
FINDINGS = _keyed_table_spec(
    "findings",
    {
        "job": "string",
        "run_date": "date",
        SERIES_COL: "bigint",
        "reason": "string",
        "detail": "string",
    },
    {},
    "concat(run_date, '_', job)",
)
RUN_LOG = _run_table_spec(
    "run_log",
    {"entry_name": "string"},
    {"text_value": "string", "number_value": "double"},
)
RUN_FEATURES = _run_table_spec(
    "run_features", {"feature": "string"}, {"importance": "double"}
)
TEST_PREDICTIONS = _run_table_spec(
    "test_predictions", {DATE_COL: "date", **double_fields(["y_true", "y_pred"])}, {}
)
FORECASTS = _run_table_spec("forecasts", {}, _FORECAST_SCHEMA)
TRIALS = _run_table_spec(
    "trials",
    {"trial": "int"},
    {
        "model_family": "string",
        "params": "string",
        "score": "double",
        "is_best": "boolean",
    },
)
TRIAL_LEDGER = _keyed_table_spec(
    "trial_ledger",
    {"search_id": "string", "trial": "int", "params": "string"},
    {"fold_rmses": "array<double>", "resumed": "boolean"},
    "search_id",
)
COLUMN_DRIFT = _run_table_spec(
    "column_drift",
    {"feature": "string"},
    {
        **dict.fromkeys(["n_baseline", "n_current", "n_distinct"], "bigint"),
        "test_name": "string",
        **double_fields(["statistic", "p_value", "drift_score"]),
        "drifted": "boolean",
    },
)
DATASET_DRIFT = _run_table_spec(
    "dataset_drift",
    {},
    {
        "n_columns": "int",
        "n_drifted": "int",
        "drift_share": "double",
        "dataset_drifted": "boolean",
    },
)
MODELS = _run_table_spec("models", {}, {"folder": "string"})
SERIES_MODELS = _run_table_spec(
    "series_models",
    {},
    {
        "features": "array<string>",
        "params": "string",
        "model": MODEL_TYPE,
        "signature": SIGNATURE_TYPE,
        "example": "array<double>",
    },
)
CHAMPIONS = _run_table_spec(
    "champions",
    {},
    {"model_run_id": "bigint", "test_rmse": "double"} | _FORECAST_SCHEMA,
)

# Monitoring.

MODEL_GAUGES = _keyed_table_spec(
    "model_gauges", _GAUGE_KEY_SCHEMA, {"run_id": "bigint", "metric_value": "double"}
)
METRIC_HISTORY = _run_table_spec(
    "metric_history",
    {"metric": "string", "feature_name": "string"},
    {"published_at": "timestamp", **double_fields(["metric_value", "watched_value"])},
)
PUBLICATIONS = _run_table_spec("publications", {}, {"published_at": "timestamp"})
MARKET_GAUGES = _keyed_table_spec(
    "market_gauges",
    {SERIES_COL: "bigint", "metric": "string"},
    {"metric_value": "double", "file_name": "string"},
)
PUNCTUAL_SAMPLES = TableSpec(
    "punctual_samples",
    INPUT_SCHEMAS["metric_samples"],
    (*_GAUGE_KEY_SCHEMA, "sampled_at"),
    utc_date("sampled_at"),
    utc_hour("sampled_at"),
)
LATE_SAMPLES = TableSpec(
    "late_samples",
    INPUT_SCHEMAS["metric_samples"],
    (*_GAUGE_KEY_SCHEMA, "sampled_at"),
    _utc_month_expr("sampled_at"),
)
# An alert moves from its series' shard to another partition when it ends, so all writes must be partition rewrites.
ALERTS = _keyed_table_spec(
    "alerts",
    _ALERT_KEY_SCHEMA,
    {
        "fired_at": "timestamp",
        "ended_at": "timestamp",
        "alert_state": "string",
        "due_at": "timestamp",
        "holds_until": "timestamp",
    },
    f"coalesce(string({utc_date('ended_at')}), {_open_alert_shard_expr(OPEN_SHARDS)})",
    f"coalesce({utc_hour('ended_at')}, {_open_alert_shard_expr(FINE_OPEN_SHARDS)})",
)
ALERT_EVENTS = _keyed_table_spec(
    "alert_events",
    _ALERT_KEY_SCHEMA | {"alert_state": "string"},
    {"changed_at": "timestamp"},
    utc_date("changed_at"),
    utc_hour("changed_at"),
)
ALERT_HORIZON = _keyed_table_spec("alert_horizon", {"settled_before": "timestamp"}, {})
OUTBOX = _keyed_table_spec(
    "alert_outbox",
    {
        "alert_name": "string",
        SERIES_COL: "bigint",
        "incident_start": "timestamp",
        "notice_at": "timestamp",
    },
    {
        "kind": "string",
        "n_firing": "int",
        "severity": "string",
        "title": "string",
        "message": "string",
    },
    _utc_month_expr("notice_at"),
    utc_date("notice_at"),
)
