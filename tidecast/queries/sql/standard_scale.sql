-- uses: training_values
WITH scaler AS (
    SELECT
        series_id, feature,
        IF(count(DISTINCT value) = 1, min(value), avg(value)) AS mean,
        IF(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS deviation
    FROM training_values
    WHERE split_name = 'train' AND isfinite(value)
    GROUP BY series_id, feature
)
SELECT series_id, trade_date, feature, split_name, IF(isfinite(value), (value - mean) / deviation, NULL) AS scaled_value
FROM training_values
LEFT JOIN scaler USING (series_id, feature)
WHERE feature <> 'spot_close_change_next'
