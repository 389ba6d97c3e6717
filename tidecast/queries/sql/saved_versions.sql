SELECT series_id, TRY_CAST(substr(file_name, 19, 10) AS DATE) AS version_date, x_cols, y_col, time_col
FROM feature_sets
WHERE regexp_full_match(file_name, 'selected_features_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json') AND version_date IS NOT NULL
