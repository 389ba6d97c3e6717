-- uses: spot_bars, futures_bars, finite_prices
WITH spot AS (
    SELECT * FROM spot_bars
    UNION ALL BY NAME
    SELECT series_id, trade_date, COLUMNS('^spot_') FROM finite_prices ANTI JOIN spot_bars USING (series_id, trade_date)
), futures AS (
    SELECT * FROM futures_bars
    UNION ALL BY NAME
    SELECT series_id, trade_date, COLUMNS('^futures_')
    FROM finite_prices
    ANTI JOIN futures_bars USING (series_id, trade_date)
)
SELECT *, 100 * (futures_close - spot_close) / nullif(spot_close, 0) AS premium_rate
FROM spot
FULL JOIN futures USING (series_id, trade_date)
