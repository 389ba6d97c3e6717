import pytest

from tests.support import (
    EPOCH,
    NAN,
    parse_date,
    create_df,
    snapshot,
    collect_sorted_rows,
)
from tidecast.functions.market import classify_sentiment
from tidecast.operators import snapshots
from tidecast.operators.breakouts import find_breakouts

TIMESTAMP_FIELD = '"timestamp": "2025/03/01 09:00:00"'

# Synthetic invalid payloads, keyed by the expected rejection reason.
INVALID_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "<html>upload failed</html>",
        "null",
        "5",
        "{" + TIMESTAMP_FIELD,
        "{" + TIMESTAMP_FIELD + ', "funding_rate": {"fundingRate": "0.1"}',
        "{" + TIMESTAMP_FIELD + ', "spot_price": 1',
        "{" + TIMESTAMP_FIELD + "} and more",
        "{" + TIMESTAMP_FIELD + "}}",
        "{" + TIMESTAMP_FIELD + "}]",
        "{" + TIMESTAMP_FIELD + '}],"x":[',
        "{" + TIMESTAMP_FIELD + '}],"enclosure_closed":true}junk',
        "{" + TIMESTAMP_FIELD + '},{"enclosure_seal":"1"}]junk',
        "{" + TIMESTAMP_FIELD + "}{" + TIMESTAMP_FIELD + "}",
        "{" + TIMESTAMP_FIELD + "},{" + TIMESTAMP_FIELD + "}",
        "[{" + TIMESTAMP_FIELD + "}]",
        "{" + TIMESTAMP_FIELD + ",}",
        "{"
        + TIMESTAMP_FIELD
        + ', "funding_rate": {"fundingRate": oops}, "spot_price": 1}',
        "{" + TIMESTAMP_FIELD + ', "funding_rate": {"fundingRate": 1 "x": 2}}',
        "{'timestamp': '2025/03/01 09:00:00'}",
    ],
    "no_timestamp": [
        "{}",
        '{"timestamp": null}',
        '{"Timestamp": "2025/03/01 09:00:00"}',
        '{"inner": {' + TIMESTAMP_FIELD + "}}",
    ],
    "bad_timestamp": [
        '{"timestamp": ' + value + "}"
        for value in (
            '""',
            "20250301",
            "{}",
            '"2025/02/30 09:00:00"',
            '"2025/03/01 24:00:00"',
            '"2025/3/1 09:00:00"',
            '"2025-03-01 09:00:00"',
            '"2025/03/01 09:00:00\\n"',
            '" 2025/03/01 09:00:00"',
        )
    ],
}


def files(spark, *rows):
    return create_df(spark, "snapshot_files", rows)


def test_rejects_invalid_files_with_reason_and_payload(spark):
    cases = [
        (reason, payload)
        for reason, payloads in INVALID_PAYLOADS.items()
        for payload in payloads
    ]
    files_df = files(
        spark,
        *(
            (1, f"{index:02d}", EPOCH, payload)
            for index, (_, payload) in enumerate(cases)
        ),
    )
    for columns in (snapshots.READING_COLUMNS, ()):
        rejected_df = snapshots.select_rejected_records(
            snapshots.decode(files_df, columns)
        )
        assert [
            row[1:]
            for row in collect_sorted_rows(
                rejected_df, "file_name", "reason", "payload"
            )
        ] == cases
    assert snapshots.flatten(files_df).isEmpty()


def test_invalid_field_nulls_only_its_own_column(spark):
    invalid_values = [
        "n/a",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        True,
        NAN,
        [1],
        {},
        None,
    ]
    rows = [
        snapshot(
            f"f{index}",
            funding_rate=value,
            usdt_supply={"market_cap": value},
            spot_price=value,
            open_interest=" 2.5 ",
        )
        for index, value in enumerate(invalid_values)
    ]
    flattened_df = snapshots.flatten(files(spark, *rows))
    assert (
        collect_sorted_rows(
            flattened_df,
            "funding_rate",
            "usdt_market_cap",
            "spot_price",
            "open_interest",
        )
        == [(None, None, None, 2.5)] * 12
    )


def test_zero_becomes_null_only_in_top_level_fields(spark):
    row = snapshot(
        "a",
        open_interest=0.0,
        spot_price="0",
        funding_rate={"fundingRate": "0"},
        fear_greed_index={"value": 0},
    )
    flattened_df = snapshots.flatten(files(spark, row, row))
    assert collect_sorted_rows(
        flattened_df, "open_interest", "spot_price", "funding_rate", "fear_greed_value"
    ) == [(None, None, 0, 0)]


def test_sentiment_must_be_an_integer(spark):
    rows = [
        snapshot(raw_value, fear_greed_index={"value": raw_value})
        for raw_value in (" 49 ", "49.5", "99999999999")
    ]
    assert [
        value
        for _, value in collect_sorted_rows(
            snapshots.flatten(files(spark, *rows)), "file_name", "fear_greed_value"
        )
    ] == [49, None, None]


def test_sentiment_class_lower_bounds_are_inclusive(spark):
    values_df = create_df(
        spark,
        "n int, fear_greed_value double",
        enumerate([24.9, 25, 45, 54.9, 55, 75, None, NAN]),
    )
    classes = [
        label
        for _, label in collect_sorted_rows(
            values_df.selectExpr("n", classify_sentiment())
        )
    ]
    assert classes == [
        "Extreme Fear",
        "Fear",
        "Neutral",
        "Neutral",
        "Greed",
        "Extreme Greed",
        *["Extreme Fear"] * 2,
    ]


def test_daily_sentiment_class_is_derived_from_mean(spark):
    rows = [
        snapshot(
            f"f{value}",
            fear_greed_index={"value": value, "value_classification": "Fear"},
        )
        for value in (50, None, 60)
    ]
    means_df = snapshots.compute_daily_means(
        snapshots.flatten(files(spark, *rows, rows[0]))
    )
    assert collect_sorted_rows(
        means_df, "n_snapshots", "fear_greed_value", "fear_greed_cls"
    ) == [(3, 55, "Greed")]


def test_closed_files_include_only_completed_days(spark):
    file_names = [
        "20250320_a.json",
        "20250321_a.json",
        "tmp_20250301.json",
        " 20250301_a",
        "2",
        "20250320x",
        "19991231_a",
    ]
    closed_df = snapshots.filter_closed_files(
        files(spark, *map(snapshot, file_names)), parse_date("2025-03-21")
    )
    assert collect_sorted_rows(closed_df, "file_name") == [("2",), ("20250320_a.json",)]


def test_latest_file_is_selected_by_day_and_sequence_number(spark):
    files_df = files(
        spark,
        snapshot("20250301_x_data_99.json", spot_price=1),
        snapshot("20250302_x_data_9.json", spot_price=2, leverage_ratio=3),
        snapshot("20250302_x_data_10.json", stamp="2020/01/01 00:00:00", spot_price=4),
        snapshot("20250302_x_data_11.json", stamp="soon"),
        snapshot("20250303_x_data_1.json.part"),
        snapshot("20250303_x_data_1234567890123456789.json"),
    )
    latest_df = snapshots.get_latest_readings(files_df)
    assert collect_sorted_rows(latest_df, "file_day", "seq") == [("20250302", 10)]
    assert dict(
        collect_sorted_rows(
            snapshots.market_gauges(latest_df), "metric", "metric_value"
        )
    ) == pytest.approx(
        {"price_usdt": 4, "fear_greed_value": 0, "funding_rate": 0, "leverage_ratio": 0}
    )


def test_latest_reading_falls_back_to_last_valid_file_regardless_of_age(spark):
    invalid_rows = [
        snapshot(f"202503{day:02d}_x_1.json", "soon", series_id)
        for day in range(1, 20)
        for series_id in (1, 2, 3)
    ]
    files_df = files(
        spark,
        *invalid_rows,
        snapshot("20190101_x_1.json"),
        snapshot("20250319_x_0.json", series=2),
    )
    actual = collect_sorted_rows(
        snapshots.get_latest_stored_readings(files_df), "series_id", "file_day"
    )
    assert actual == [(1, "20190101"), (2, "20250319")]


def test_breakout_spans_gaps_but_ends_on_price_within_limit_or_new_period(spark):
    daily_prices = [
        ("2025-01-09", 10, 5),
        ("2025-01-10", NAN, None),
        ("2025-02-01", 11, 5),
    ]
    schema = "series_id bigint, trade_date date, spot_high double, spot_low double"
    prices_df = create_df(
        spark,
        schema,
        [(1, parse_date(date), high, low) for date, high, low in daily_prices],
    )
    quotes = {
        "02/01": 12,
        "02/02": None,
        "02/20": 13,
        "02/21": 10,
        "02/28": 12,
        "03/01": 12,
        "03/02": 4,
    }
    rows = [
        snapshot(month_day, f"2025/{month_day} 09:00:00", spot_price=price)
        for month_day, price in quotes.items()
    ]
    breakouts_df = find_breakouts(
        snapshots.flatten(files(spark, *rows, *rows)), prices_df
    )
    assert collect_sorted_rows(
        breakouts_df,
        "side",
        "first_file",
        "limit_price",
        "n_snapshots",
        "extreme_price",
    ) == [
        ("high", "02/01", 10, 2, 13),
        ("high", "02/28", 10, 1, 12),
        ("high", "03/01", 11, 1, 12),
        ("low", "03/02", 5, 1, 4),
    ]


def test_forward_fill_spans_days_but_not_series(spark):
    files_df = files(
        spark,
        snapshot("a", "2025/03/01 08:00:00"),
        snapshot("c", "2025/03/01 09:00:00", spot_price=2),
        snapshot("b", "2025/03/01 09:00:00", spot_price=1),
        snapshot("d", "2025/03/02 10:00:00", spot_price=0),
        snapshot("e", "2025/03/09 00:00:00"),
        snapshot("f", "2025/03/09 00:00:00", series=2),
    )
    filled_df = snapshots.forward_fill_readings(snapshots.flatten(files_df))
    assert [
        price for _, price in collect_sorted_rows(filled_df, "file_name", "spot_price")
    ] == [None, 1, 2, 2, 2, None]
