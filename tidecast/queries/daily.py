"""Queries that load, store and transform the daily price, macro and market tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.market import classify_sentiment
from tidecast.functions.numeric import is_finite
from tidecast.functions.periods import ONE_DAY, DateRange, get_refresh_range
from tidecast.operators import bars, features, indicators, timeseries
from tidecast.plans import refresh
from tidecast.queries.defaults import AS_OF, CALENDAR
from tidecast.schemas import (
    DATE_COL,
    DAY_KEY,
    INPUT_SCHEMAS,
    MARKET_MEASURES,
    PRICE_MEASURES,
    SERIES_COL,
)
from tidecast.session import materialize
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.relational import embedded_database
from tidecast.sources.table import TableSpec, Warehouse


def _read_sanitized(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return timeseries.nullify_non_finite(InputReader(spark, data_dir).read(table))


def _seed_warehouse(
    spark: SparkSession, data_dir: str, table: TableSpec, buckets: int = 0
) -> tuple[InputReader, Warehouse]:
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse.scratch(spark, buckets=buckets)
    refresh.import_history(inputs, warehouse, [table])
    return inputs, warehouse


def ohlcv_normalize(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DateRange(date(2025, 1, 1), AS_OF - ONE_DAY),
) -> DataFrame:
    """Deduplicate downloaded bars to their latest version and pivot spot and futures into columns."""
    return bars.price_columns(
        bars.settle(InputReader(spark, data_dir).read("price_bars"), days)
    )


def calendar_spine_join(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 1, 15),
    end: date = date(2025, 3, 15),
) -> DataFrame:
    """Return bars and premium on a date spine from ``start`` (inclusive) to ``end`` (exclusive)."""
    return bars.on_calendar(
        InputReader(spark, data_dir).read("price_bars"),
        DateRange(start, end).without_last_day(),
    )


def utc_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quote in a known time zone with its UTC date."""
    quotes_df = (
        InputReader(spark, data_dir)
        .read("indicator_quotes")
        .select("quote_id", "symbol", "tz_name", "quoted_at")
    )
    return indicators.with_utc_date(quotes_df).drop("quoted_at").distinct()


def indicator_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per symbol and UTC date, with names for the known indicators."""
    quotes_df = InputReader(spark, data_dir).read("indicator_quotes")
    refresh.quarantine_quotes(Warehouse.scratch(spark), quotes_df)
    return indicators.normalize(quotes_df)


def anchor_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the four macro indicators to the dates of the policy rate."""
    return indicators.align(InputReader(spark, data_dir).read("indicator_quotes"))


def keyed_upsert(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Upsert only the spot bars into the price table and return the table with each row's merge outcome.

    The table is bucketed (one bucket per core by default), so the merge shuffles only the incoming bars.
    """
    num_buckets = spark.sparkContext.defaultParallelism if buckets is None else buckets
    inputs, warehouse = _seed_warehouse(spark, data_dir, catalog.PRICES, num_buckets)
    spot_df = bars.price_columns(
        bars.settle(inputs.read("price_bars").filter("market = 'spot'")), ("spot",)
    )
    return (
        refresh.Change.apply(warehouse[catalog.PRICES], materialize(spot_df))
        .outcomes()
        .drop("premium_rate")
    )


def market_metrics_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the snapshot files for all completed days and return the updated market table."""
    inputs, warehouse = _seed_warehouse(spark, data_dir, catalog.MARKET)
    return refresh.refresh_market(warehouse, inputs.snapshot_files(), as_of).after


def price_history_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reload bars since the start of the previous month and return the updated price table."""
    inputs, warehouse = _seed_warehouse(spark, data_dir, catalog.PRICES)
    return refresh.refresh_prices(
        warehouse, inputs.read("price_bars"), get_refresh_range(as_of)
    ).after


def macro_metrics_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reload indicators since the start of the previous month and return the updated macro table."""
    inputs, warehouse = _seed_warehouse(spark, data_dir, catalog.MACRO)
    return refresh.refresh_macro(
        warehouse, inputs.read("indicator_quotes"), get_refresh_range(as_of)
    ).after


def data_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Refresh the market, price and macro tables and return the change counts for each."""
    return refresh.refresh_all(
        InputReader(spark, data_dir), Warehouse.scratch(spark), as_of
    )


def month_range_scan(
    spark: SparkSession, data_dir: str, first: str = "2024-10", last: str = "2025-01"
) -> DataFrame:
    """Write the price history partitioned by month, then read only the partitions from ``first`` through ``last``."""
    _, warehouse = _seed_warehouse(spark, data_dir, catalog.PRICES)
    prices_table = warehouse[catalog.PRICES]
    return prices_table.read(prices_table.partitions(first, last)).drop("premium_rate")


def sql_source(
    spark: SparkSession, data_dir: str, days: DateRange = CALENDAR.test
) -> DataFrame:
    """Load the market table into an embedded relational database and query a date range from it."""
    table = "market_metrics"
    schema = INPUT_SCHEMAS["market_metrics"]
    with embedded_database(spark) as database:
        database.create_table(table, schema, DAY_KEY)
        database.upsert(table, _read_sanitized(spark, data_dir, table), DAY_KEY)
        return materialize(database.read_days(table, schema, days))


def numeric_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market table with NaN and infinite values replaced by null."""
    return _read_sanitized(spark, data_dir, "market_metrics")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market table rows that have no missing values."""
    return timeseries.drop_incomplete_rows(
        _read_sanitized(spark, data_dir, "market_metrics")
    )


def sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's stored sentiment value."""
    market_df = _read_sanitized(spark, data_dir, "market_metrics")
    return market_df.selectExpr(
        *DAY_KEY, "fear_greed_value", f"{classify_sentiment()} AS fear_greed_cls"
    )


def basis_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily futures premium over spot, in percent."""
    prices_df = _read_sanitized(spark, data_dir, "price_history")
    return features.add_premium(
        prices_df.select(*DAY_KEY, "spot_close", "futures_close")
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date on which each series has a finite spot close."""
    return timeseries.get_series_date_range(
        InputReader(spark, data_dir)
        .read("price_history")
        .filter(is_finite("spot_close"))
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest stored row and its last date with a spot close."""
    aggregates = {"last_spot_date": f"max(IF(spot_close IS NULL, NULL, {DATE_COL}))"}
    return timeseries.get_latest_rows(
        _read_sanitized(spark, data_dir, "price_history"),
        [SERIES_COL],
        [DATE_COL],
        aggregates,
    )


def price_macro_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily prices with macro measures on date."""
    inputs = InputReader(spark, data_dir)
    return features.join_macro(
        inputs.read("price_history"), inputs.read("macro_metrics")
    )


def price_macro_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices and macro measures, forward-filled over weekends and gaps."""
    inputs = InputReader(spark, data_dir)
    return features.build_filled_daily(
        inputs.read("price_history"), inputs.read("macro_metrics")
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing market measures within each series."""
    return timeseries.forward_fill(
        _read_sanitized(spark, data_dir, "market_metrics"), MARKET_MEASURES
    )


def resample_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the market table to monthly means, including months with no rows."""
    return timeseries.resample(
        _read_sanitized(spark, data_dir, "market_metrics"), MARKET_MEASURES, "month"
    )


def resample_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily prices to yearly means."""
    return timeseries.resample(
        _read_sanitized(spark, data_dir, "price_history"), PRICE_MEASURES, "year"
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-over-row percent change of each daily price measure."""
    return timeseries.add_pct_changes(
        _read_sanitized(spark, data_dir, "price_history"), PRICE_MEASURES
    ).drop(*PRICE_MEASURES)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market table with each measure lagged by 3, 6, 9 and 12 rows."""
    return timeseries.add_lags(
        _read_sanitized(spark, data_dir, "market_metrics"), MARKET_MEASURES
    )
