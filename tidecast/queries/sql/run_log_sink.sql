-- uses: split_calendar, regression_metrics
WITH texts AS (
    SELECT
        run_id, COLUMNS('^(train|test)_(start|end)$')::VARCHAR, validation_method, prediction_month,
        IF(model_list IS NULL, NULL, coalesce(list_aggregate(model_list, 'string_agg', ','), '')) AS model_list
    FROM training_runs
    JOIN split_calendar USING (run_id)
), numbers AS (
    SELECT
        run_id, n_splits::DOUBLE AS n_splits, bagging_n::DOUBLE AS bagging_n, bagging_fraction,
        predicted_change AS predicted_next_month_change,
        round((epoch_us(ended_at) - epoch_us(started_at)) * 0.000001, 2)::DOUBLE AS training_time
    FROM training_runs
), metrics AS (
    SELECT run_id, split_name, rmse, r2, smape, n_rows::DOUBLE AS sample_size FROM regression_metrics
), entries AS (
    SELECT * FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (run_id)) INTO NAME entry_name VALUE text_value)
    UNION ALL BY NAME
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (run_id)) INTO NAME entry_name VALUE number_value)
    UNION ALL BY NAME
    SELECT run_id, split_name || '_' || metric AS entry_name, number_value
    FROM (UNPIVOT metrics ON rmse, r2, smape, sample_size INTO NAME metric VALUE number_value)
)
SELECT entries.*, series_id
FROM entries
JOIN training_runs USING (run_id)
WHERE text_value IS NOT NULL OR isfinite(number_value)
