-- uses: reloaded_market, numeric_sanitize, sentiment_bands
SELECT merged.*, fear_greed_cls
FROM (
    SELECT * FROM reloaded_market
    UNION ALL BY NAME
    SELECT * FROM numeric_sanitize ANTI JOIN reloaded_market USING (series_id, trade_date)
) AS merged
JOIN sentiment_bands ON coalesce(fear_greed_value, 0) >= band_start AND coalesce(fear_greed_value, 0) < band_end
