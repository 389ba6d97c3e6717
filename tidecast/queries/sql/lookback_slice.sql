-- uses: split_calendar, finite_prices
SELECT run_id, finite_prices.*
FROM split_calendar
JOIN training_runs USING (run_id)
JOIN finite_prices USING (series_id)
WHERE trade_date BETWEEN scan_start AND scan_end
