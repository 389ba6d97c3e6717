-- uses: reloaded_prices, finite_prices
SELECT *, 100 * (futures_close - spot_close) / nullif(spot_close, 0) AS premium_rate
FROM (
    SELECT * FROM reloaded_prices
    UNION ALL BY NAME
    SELECT * FROM finite_prices ANTI JOIN reloaded_prices USING (series_id, trade_date)
)
