-- uses: spot_bars, futures_bars
WITH spine AS (
    SELECT series_id, unnest(generate_series(DATE '2025-02-01', max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM spot_bars
    WHERE spot_bars.trade_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-19'
    GROUP BY series_id
)
SELECT *
FROM spine
LEFT JOIN spot_bars USING (series_id, trade_date)
LEFT JOIN futures_bars USING (series_id, trade_date)
