-- uses: finite_prices
SELECT
    series_id, trade_date, spot_close, futures_close,
    100 * (futures_close - spot_close) / nullif(spot_close, 0) AS premium_rate
FROM finite_prices
