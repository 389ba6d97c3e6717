-- uses: snapshot_flatten, closed_day_scan
SELECT series_id, trade_date, avg(COLUMNS('^(funding|open|leverage|usdt)_|_value$'))
FROM snapshot_flatten
SEMI JOIN closed_day_scan USING (series_id, file_name)
GROUP BY series_id, trade_date
