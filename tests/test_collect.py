import json

from tests.support import at, collect_sorted_rows
from tidecast.operators import snapshots
from tidecast.queries import snapshots as queries

# All responses in this file, including the truncated ones, are synthetic test data.
FUNDING = {"symbol": "XUSDT", "fundingTime": 1740787200000, "fundingRate": "0.00010000"}
SENTIMENT = {
    "value": "49",
    "value_classification": "Neutral",
    "timestamp": "1740787200",
}
RESPONSES = [
    (1, 1, at(0.75), "spot_price", 200, '{"price": "1"}'),
    (2, 1, at(0.75), "spot_price", 304, '{"price": "0"}'),
    (3, 1, at(0.75), "spot_price", 500, '{"price": "3"}'),
    (4, 1, at(0.75), "spot_price", None, '{"price": "4"}'),
    (5, 1, at(0.75), "open_interest", 200, '{"openInterest": 5}'),
    (6, 1, at(0.75), "open_interest", 200, '{"openInterest": 6, "sym'),
    (7, 1, at(0.75), "funding_rate", 200, json.dumps([FUNDING, 7])),
    (7, 1, at(0.75), "funding_rate", 200, json.dumps([FUNDING, 7])),
    (8, 1, at(0.75), "leverage_ratio", 200, '{"longShortRatio": "1.5"}'),
    (9, 1, at(0.75), "fear_greed_index", 200, json.dumps({"data": [SENTIMENT]})),
    (
        10,
        1,
        at(0.75),
        "usdt_supply",
        200,
        '{"market_data": {"market_cap": 3, "circulating_supply": 9}, "symbol": "usdt"}',
    ),
    (11, 1, at(7200), "ping", 200, "{}"),
    (12, 1, at(16 * 3600), "Spot_Price", 200, '{"price": "1"}'),
]


def test_stored_documents_decode_to_assembled_values(spark, data_dir):
    columns = (
        "series_id",
        "local_time",
        "funding_rate",
        "fear_greed_value",
        "fear_greed_cls",
        "usdt_market_cap",
    )
    decoded_df = snapshots.flatten(queries.snapshot_sink(spark, data_dir))
    assert collect_sorted_rows(decoded_df, *columns) == collect_sorted_rows(
        queries.snapshot_assemble(spark, data_dir), *columns
    )
