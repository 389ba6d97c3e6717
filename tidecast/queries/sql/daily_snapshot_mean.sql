-- uses: snapshot_flatten, sentiment_bands
WITH means AS (
    SELECT series_id, trade_date, count(*) AS n_snapshots, avg(COLUMNS('^(funding|open|leverage|usdt)_|_value$'))
    FROM snapshot_flatten
    GROUP BY series_id, trade_date
)
SELECT means.*, fear_greed_cls
FROM means
JOIN sentiment_bands ON coalesce(fear_greed_value, 0) >= band_start AND coalesce(fear_greed_value, 0) < band_end
