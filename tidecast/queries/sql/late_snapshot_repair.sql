-- uses: snapshot_flatten
SELECT
    series_id, trade_date,
    count(*) FILTER (timezone('Asia/Taipei', landed_at)::DATE <= trade_date) AS n_punctual,
    count(*) FILTER (timezone('Asia/Taipei', landed_at)::DATE > trade_date) AS n_late,
    avg(COLUMNS('^(funding|open|leverage|usdt)_|_value$'))
FROM snapshot_flatten
JOIN (SELECT DISTINCT series_id, file_name, landed_at FROM snapshot_files) USING (series_id, file_name)
GROUP BY series_id, trade_date
HAVING n_late > 0
