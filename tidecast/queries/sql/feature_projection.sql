-- uses: training_values, latest_feature_set
SELECT series_id, trade_date, feature, value AS feature_value, split_name, label AS spot_close_change_next
FROM training_values
JOIN latest_feature_set USING (series_id)
WHERE list_contains(x_cols, feature) AND feature <> 'spot_close_change_next'
