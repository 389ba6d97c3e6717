SELECT series_id, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM price_history
WHERE isfinite(spot_close)
GROUP BY series_id
