-- uses: sample_levels
SELECT alert_name, series_id, feature_name, sampled_at, n_samples, window_mean, breached
FROM sample_levels
WHERE window_s > 0 AND sampled_at > cut_off - to_seconds(max_age_s)
