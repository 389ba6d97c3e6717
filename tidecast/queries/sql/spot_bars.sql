-- uses: winning_bars
SELECT series_id, trade_date, COLUMNS('(.*)_price') AS 'spot_\1', volume AS spot_volume
FROM winning_bars
WHERE market = 'spot'
