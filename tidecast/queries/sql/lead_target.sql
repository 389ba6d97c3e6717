-- uses: monthly_base_features
SELECT
    series_id, trade_date, spot_close_change,
    lead(spot_close_change) OVER (PARTITION BY series_id ORDER BY trade_date) AS spot_close_change_next
FROM monthly_base_features
