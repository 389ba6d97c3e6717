-- uses: spot_bars, futures_bars
SELECT *
FROM spot_bars
FULL JOIN futures_bars USING (series_id, trade_date)
WHERE trade_date >= DATE '2025-01-01' AND trade_date < DATE '2025-03-21'
