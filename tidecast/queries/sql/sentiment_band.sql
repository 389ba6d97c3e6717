-- uses: numeric_sanitize, sentiment_bands
SELECT series_id, trade_date, fear_greed_value, fear_greed_cls
FROM numeric_sanitize
JOIN sentiment_bands ON coalesce(fear_greed_value, 0) >= band_start AND coalesce(fear_greed_value, 0) < band_end
