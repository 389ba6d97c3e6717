-- uses: finite_prices, series_extent
SELECT finite_prices.*, last_date AS last_spot_date
FROM finite_prices
LEFT JOIN series_extent USING (series_id)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY series_id)
