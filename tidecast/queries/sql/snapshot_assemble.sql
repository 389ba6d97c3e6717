-- uses: local_time_stamp
WITH answers AS (
    SELECT series_id, polled_at, feed, IF(json_valid(payload), payload, NULL) AS body
    FROM api_responses
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY series_id, polled_at, feed ORDER BY response_id DESC) = 1
), texts AS (
    SELECT
        series_id, polled_at, local_time,
        max(body ->> '$.price') FILTER (feed = 'spot_price') AS spot_price,
        max(body ->> '$[0].fundingRate') FILTER (feed = 'funding_rate') AS funding_rate,
        max(body ->> '$.openInterest') FILTER (feed = 'open_interest') AS open_interest,
        max(body ->> '$[0].longShortRatio') FILTER (feed = 'leverage_ratio') AS leverage_ratio,
        max(body ->> '$.data[0].value') FILTER (feed = 'fear_greed_index') AS sentiment,
        max(body ->> '$.data[0].value_classification') FILTER (feed = 'fear_greed_index') AS fear_greed_cls,
        max(upper(body ->> '$.symbol')) FILTER (feed = 'usdt_supply') AS symbol,
        max(body ->> '$.market_data.circulating_supply') FILTER (feed = 'usdt_supply') AS usdt_supply,
        max(body ->> '$.market_data.market_cap.usd') FILTER (feed = 'usdt_supply') AS usdt_market_cap
    FROM local_time_stamp
    LEFT JOIN answers USING (series_id, polled_at)
    GROUP BY series_id, polled_at, local_time
)
SELECT
    series_id, polled_at, local_time, fear_greed_cls, symbol AS usdt_symbol,
    IF(regexp_full_match(sentiment, ' *[+-]?[0-9]+ *'), TRY_CAST(sentiment AS INTEGER), NULL) AS fear_greed_value,
    list_filter([TRY_CAST(COLUMNS('^(spot|funding|open|leverage|usdt)_') AS DOUBLE)], lambda x: isfinite(x))[1]
FROM texts
