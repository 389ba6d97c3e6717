-- uses: spot_bars, finite_prices
SELECT spot_bars.*, COLUMNS('^futures_'), IF(stored.series_id IS NULL, 'inserted', 'updated') AS outcome
FROM spot_bars
LEFT JOIN finite_prices AS stored USING (series_id, trade_date)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM finite_prices ANTI JOIN spot_bars USING (series_id, trade_date)
