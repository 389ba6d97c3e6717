-- uses: winning_bars
SELECT series_id, trade_date, COLUMNS('(.*)_price') AS 'futures_\1', volume AS futures_volume
FROM winning_bars
WHERE market = 'futures'
