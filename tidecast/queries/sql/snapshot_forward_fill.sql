-- uses: snapshot_flatten
SELECT
    series_id, file_name, local_time,
    last_value(COLUMNS('^(spot|funding|open|leverage|usdt)_|_value$') IGNORE NULLS)
        OVER (PARTITION BY series_id ORDER BY local_time, file_name)
FROM snapshot_flatten
