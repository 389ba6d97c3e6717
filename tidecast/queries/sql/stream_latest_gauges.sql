-- uses: latest_snapshot
SELECT
    series_id,
    unnest(['price_usdt', 'fear_greed_value', 'funding_rate', 'leverage_ratio']) AS metric,
    unnest(list_transform([spot_price, fear_greed_value, funding_rate, leverage_ratio], lambda x: coalesce(x, 0)))
        AS metric_value,
    file_name
FROM latest_snapshot
