from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    INF,
    NAN,
    parse_date,
    create_df,
    collect_as_pandas,
    collect_sorted_rows,
)
from tidecast.operators import timeseries
from tidecast.queries import daily
from tidecast.schemas import MARKET_MEASURES

SCHEMA = "series_id bigint, trade_date date, x double"
START = parse_date("2023-11-20")

VALUE_STRATEGY = st.one_of(
    st.none(),
    st.sampled_from([0.0, NAN, INF, -INF]),
    st.integers(-500, 500).map(lambda n: n / 8),
)
TABLE_STRATEGY = st.dictionaries(
    st.tuples(st.integers(1, 3), st.integers(0, 200)),
    VALUE_STRATEGY,
    min_size=1,
    max_size=40,
)


def create_series_df(spark, values):
    return create_df(
        spark,
        SCHEMA,
        [
            (1, START + timedelta(days), value)
            for days, value in reversed(list(enumerate(values)))
        ],
    )


def collect_column(df, column):
    return [value for _, value in collect_sorted_rows(df, "trade_date", column)]


def test_forward_fill_keeps_leading_nulls(spark):
    filled_df = timeseries.forward_fill(
        create_series_df(spark, [None, 1, None, None, 4]), ["x"]
    )
    assert collect_column(filled_df, "x") == [None, 1, 1, 1, 4]


def test_pct_change_handles_nulls_and_zeros(spark):
    changes_df = timeseries.add_pct_changes(
        create_series_df(spark, [None, 100, 110, None, 121, 0, 0, 5, 0, -1]), ["x"]
    )
    assert collect_column(changes_df, "x_change") == pytest.approx(
        [0, 0, 10, 0, 10, -100, 0, INF, -100, -INF]
    )


def test_lead_target_uses_next_row_value(spark):
    labelled_df = timeseries.lead_target(create_series_df(spark, [1, 2, 3]), "x")
    assert "x" not in labelled_df.columns
    assert collect_column(labelled_df, "x_next") == [2, 3, None]


def test_drop_incomplete_rows_keeps_infinities(spark):
    assert collect_column(
        timeseries.drop_incomplete_rows(create_series_df(spark, [1, None, NAN, INF])),
        "x",
    ) == [1, INF]


def test_resample_includes_empty_months_and_years(spark):
    df = create_df(
        spark,
        SCHEMA,
        [
            (1, parse_date("2024-01-01"), 1),
            (1, parse_date("2024-01-31"), 3),
            (1, parse_date("2024-03-02"), 5),
        ],
    )
    assert collect_sorted_rows(timeseries.resample(df, ["x"], keys=[])) == [
        (parse_date("2024-01-31"), 2, 2),
        (parse_date("2024-02-29"), 0, None),
        (parse_date("2024-03-31"), 1, 5),
    ]
    yearly_df = timeseries.resample(
        df.union(create_df(spark, SCHEMA, [(1, parse_date("2026-12-31"), 7)])),
        ["x"],
        "year",
    )
    assert collect_sorted_rows(yearly_df, "trade_date", "x") == [
        (parse_date("2024-12-31"), 3),
        (parse_date("2025-12-31"), None),
        (parse_date("2026-12-31"), 7),
    ]


def test_mean_of_equal_values_is_exact(spark):
    assert collect_column(
        timeseries.resample(create_series_df(spark, [0.1] * 10), ["x"]), "x"
    ) == [0.1]


def test_resample_rejects_unsupported_frequency(spark):
    with pytest.raises(ValueError, match="frequency"):
        timeseries.resample(create_series_df(spark, [1]), ["x"], "week")


def test_latest_rows_preserve_null_values(spark):
    df = create_series_df(spark, [1, 2, None])
    assert collect_sorted_rows(timeseries.get_latest_rows(df)) == [
        (1, START + timedelta(2), None)
    ]
    assert collect_column(timeseries.tail_rows(df, 2), "x") == [2, None]
    assert (
        collect_sorted_rows(timeseries.get_latest_rows(df.where("false"), keys=[]))
        == []
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(TABLE_STRATEGY)
def test_operators_match_pandas(spark, table):
    records = [
        (series_id, START + timedelta(days), value)
        for (series_id, days), value in table.items()
    ]
    df = timeseries.nullify_non_finite(create_df(spark, SCHEMA, records))
    features_df = timeseries.add_lags(timeseries.add_pct_changes(df, ["x"]), ["x"], [2])
    actual = collect_as_pandas(timeseries.forward_fill(features_df, ["x"])).sort_values(
        ["series_id", "trade_date"]
    )
    actual_monthly = collect_as_pandas(timeseries.resample(df, ["x"])).sort_values(
        ["series_id", "trade_date"]
    )

    expected = pd.DataFrame(
        records, columns=["series_id", "trade_date", "x"]
    ).sort_values(["series_id", "trade_date"])
    expected = expected.astype({"x": float, "trade_date": "datetime64[ns]"}).replace(
        [INF, -INF], NAN
    )
    expected_filled = expected.groupby("series_id")["x"].ffill()
    expected_changes = 100 * expected_filled.groupby(expected["series_id"]).pct_change(
        fill_method=None
    ).fillna(0)
    np.testing.assert_allclose(actual["x"], expected_filled)
    np.testing.assert_allclose(actual["x_change"], expected_changes, atol=1e-9)
    np.testing.assert_allclose(
        actual["x_lag_2"], expected.groupby("series_id")["x"].shift(2)
    )
    np.testing.assert_allclose(
        actual_monthly["x"],
        expected.set_index("trade_date")
        .groupby("series_id")["x"]
        .resample("ME")
        .mean(),
    )


def test_market_lags_match_pandas(spark, data_dir):
    sort_columns = ["series_id", "trade_date"]
    actual = collect_as_pandas(daily.lag_features(spark, data_dir)).sort_values(
        sort_columns
    )
    market_pdf = (
        pd.read_parquet(f"{data_dir}/market_metrics.parquet")
        .sort_values(sort_columns)
        .replace([INF, -INF], NAN)
    )
    for column in MARKET_MEASURES:
        for lag in (3, 6, 9, 12):
            np.testing.assert_array_equal(
                actual[f"{column}_lag_{lag}"],
                market_pdf.groupby("series_id")[column].shift(lag),
            )
