-- uses: daily_snapshot_mean
SELECT * FROM daily_snapshot_mean WHERE trade_date < DATE '2025-03-21'
