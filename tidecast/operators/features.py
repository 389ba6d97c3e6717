"""Build monthly feature and training tables from daily prices and macro data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidecast.functions.market import high_low_range, premium_rate
from tidecast.functions.numeric import is_finite
from tidecast.functions.periods import DateRange, SplitCalendar
from tidecast.functions.sql import with_columns, require_columns
from tidecast.operators.timeseries import (
    add_pct_changes,
    add_lags,
    drop_incomplete_rows,
    forward_fill,
    lag_name,
    lead_target,
    resample,
    nullify_non_finite,
)
from tidecast.schemas import DATE_COL, DAY_KEY, MACRO_MEASURES, MARKETS, PRICE_MEASURES

TARGET = "spot_close_change"
MONTHLY_LAGS = (6, 12)

DAILY_MEASURES = (*PRICE_MEASURES, *MACRO_MEASURES)
LEVELS = (
    *DAILY_MEASURES,
    "premium_rate",
    *(f"{market}_high_low_range" for market in MARKETS),
)
BASE_MEASURES = (*LEVELS, *(f"{name}_change" for name in LEVELS))


def label_name(target: str) -> str:
    return f"{target}_next"


def with_lag_names(columns: Sequence[str]) -> list[str]:
    return [
        *columns,
        *(lag_name(name, lag) for name in columns for lag in MONTHLY_LAGS),
    ]


def get_base_candidates(target: str = TARGET) -> list[str]:
    """Return the unlagged candidate features, excluding ``target`` because its label replaces it."""
    if target not in BASE_MEASURES:
        raise ValueError(f"{target!r} is not a monthly measure")
    return [name for name in BASE_MEASURES if name != target]


LABEL = label_name(TARGET)
FEATURES = tuple(with_lag_names(get_base_candidates()))


def add_premium(prices: DataFrame) -> DataFrame:
    require_columns(prices, ["spot_close", "futures_close"], "the price table")
    return with_columns(prices, {"premium_rate": premium_rate()})


def add_ranges(prices: DataFrame) -> DataFrame:
    return with_columns(
        prices,
        {f"{market}_high_low_range": high_low_range(market) for market in MARKETS},
    )


def join_macro(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join daily prices to macro measures on date and replace non-finite values with null."""
    joined_df = prices.join(macro.select(DATE_COL, *MACRO_MEASURES), DATE_COL, "left")
    return nullify_non_finite(joined_df.selectExpr(*DAY_KEY, *DAILY_MEASURES))


def build_filled_daily(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Join prices and macro data, then forward-fill weekends and gaps."""
    return forward_fill(join_macro(prices, macro), DAILY_MEASURES)


def compute_monthly_means(
    prices: DataFrame, macro: DataFrame, scan_range: DateRange
) -> DataFrame:
    """Resample the forward-filled daily rows to monthly means. Values before ``scan_range`` are not used to fill."""
    daily_df = build_filled_daily(
        prices.filter(scan_range.covers()), macro.filter(scan_range.covers())
    )
    return resample(daily_df, DAILY_MEASURES).drop("n_days")


def build_monthly_base(
    prices: DataFrame, macro: DataFrame, scan_range: DateRange
) -> DataFrame:
    """Build the 34 unlagged measures: monthly means, their premium and ranges, and the percent change of each."""
    return add_pct_changes(
        add_ranges(add_premium(compute_monthly_means(prices, macro, scan_range))),
        LEVELS,
    )


def add_monthly_lags(base_df: DataFrame) -> DataFrame:
    """Add lag features, for 102 measures in total, and drop months with any missing value."""
    return drop_incomplete_rows(add_lags(base_df, BASE_MEASURES, MONTHLY_LAGS))


def build_monthly_features(
    prices: DataFrame, macro: DataFrame, scan_range: DateRange
) -> DataFrame:
    """Build the monthly feature table. The whole pipeline uses a single shuffle, partitioned by series."""
    return add_monthly_lags(build_monthly_base(prices, macro, scan_range))


def split_name(calendar: SplitCalendar) -> str:
    return f"CASE WHEN {calendar.train.covers()} THEN 'train' WHEN {calendar.test.covers()} THEN 'test' END"


def assign_splits(df: DataFrame, calendar: SplitCalendar) -> DataFrame:
    """Filter to the train and test date ranges and add ``split_name``."""
    return df.filter(calendar.train_and_test.covers()).selectExpr(
        "*", f"{split_name(calendar)} AS split_name"
    )


def add_labels(features: DataFrame, target: str = TARGET) -> DataFrame:
    """Label each row with the next target value in its series, then drop the target and its lags."""
    return lead_target(features, target).drop(*with_lag_names([target]))


def build_training_rows(
    features: DataFrame, calendar: SplitCalendar, target: str = TARGET
) -> DataFrame:
    """Return the labelled rows of the train and test splits."""
    return assign_splits(
        add_labels(features, target).filter(f"{label_name(target)} IS NOT NULL"),
        calendar,
    )


def build_model_rows(
    features: DataFrame, calendar: SplitCalendar, target: str = TARGET
) -> DataFrame:
    """Return the train and test rows, plus each series' latest (unlabelled) month as the ``forecast`` split."""
    split_expr = f"IF({label_name(target)} IS NULL, 'forecast', {split_name(calendar)}) AS split_name"
    return (
        add_labels(features, target)
        .selectExpr("*", split_expr)
        .filter("split_name IS NOT NULL")
    )


def drop_infinite_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows with an infinite label, since error metrics cannot be computed on them."""
    return df.filter(f"{label} IS NULL OR {is_finite(label)}")
