-- uses: snapshot_documents
WITH numbers AS (
    SELECT
        series_id, file_name, local_time, trade_date,
        nullif(TRY_CAST(document ->> '$.spot_price' AS DOUBLE), 0) AS spot_price,
        TRY_CAST(document ->> '$.funding_rate.fundingRate' AS DOUBLE) AS funding_rate,
        nullif(TRY_CAST(document ->> '$.open_interest' AS DOUBLE), 0) AS open_interest,
        nullif(TRY_CAST(document ->> '$.leverage_ratio' AS DOUBLE), 0) AS leverage_ratio,
        document ->> '$.fear_greed_index.value' AS sentiment,
        document ->> '$.fear_greed_index.value_classification' AS fear_greed_cls,
        TRY_CAST(document ->> '$.usdt_supply.circulating_supply' AS DOUBLE) AS usdt_supply,
        TRY_CAST(document ->> '$.usdt_supply.market_cap' AS DOUBLE) AS usdt_market_cap
    FROM snapshot_documents
    WHERE trade_date IS NOT NULL
)
SELECT
    series_id, file_name, local_time, trade_date, fear_greed_cls,
    IF(regexp_full_match(sentiment, ' *[+-]?[0-9]+ *'), TRY_CAST(sentiment AS INTEGER), NULL) AS fear_greed_value,
    list_filter([COLUMNS('^(spot|funding|open|leverage|usdt)_')], lambda x: isfinite(x))[1]
FROM numbers
