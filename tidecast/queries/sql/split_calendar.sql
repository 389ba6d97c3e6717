WITH settings AS (
    SELECT
        run_id,
        timezone('UTC', started_at)::DATE AS as_of,
        coalesce(
            train_unit IN ('year', 'month') AND test_unit IN ('year', 'month')
            AND train_value BETWEEN 1 AND 120 AND test_value BETWEEN 1 AND 120,
            false
        ) AS is_valid,
        IF(is_valid, to_months(train_value * IF(train_unit = 'year', 12, 1)), NULL) AS train_length,
        IF(is_valid, to_months(test_value * IF(test_unit = 'year', 12, 1)), NULL) AS test_length,
        IF(is_valid, date_trunc('month', as_of) - to_months(coalesce(delay_one_month, true)::INTEGER), NULL) AS anchor
    FROM training_runs
)
SELECT
    run_id, as_of, is_valid,
    (anchor - test_length)::DATE AS test_start,
    anchor::DATE - 1 AS test_end,
    (test_start - train_length)::DATE AS train_start,
    test_start - 1 AS train_end,
    (train_start - INTERVAL 13 MONTH)::DATE AS scan_start,
    last_day(test_end + 1) AS scan_end,
    (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS refresh_start,
    as_of - 1 AS refresh_end
FROM settings
