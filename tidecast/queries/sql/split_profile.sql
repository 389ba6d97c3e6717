-- uses: split_calendar
WITH slices AS (
    SELECT
        run_id, series_id,
        unnest(['warmup', 'train', 'test', 'label']) AS slice_name,
        unnest([scan_start, train_start, test_start, test_end + 1]) AS slice_start,
        unnest([train_start - 1, train_end, test_end, scan_end]) AS slice_end
    FROM split_calendar
    JOIN training_runs USING (run_id)
    WHERE is_valid
)
SELECT
    run_id, slice_name, slices.series_id,
    count(trade_date) AS n_days, count(DISTINCT last_day(trade_date)) AS n_months,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM slices
LEFT JOIN price_history ON slices.series_id = price_history.series_id AND trade_date BETWEEN slice_start AND slice_end
GROUP BY ALL
