-- uses: watched_samples
SELECT alert_name, series_id, feature_name, sampled_at, metric_value, severity
FROM watched_samples
WHERE window_s <= 0 AND sampled_at > cut_off - to_seconds(max_age_s)
    AND (comparison = '<' AND metric_value < threshold OR comparison = '>' AND metric_value > threshold)
