-- uses: top_k_features, target_correlation
SELECT run_id, feature, series_id, importance, abs_corr
FROM top_k_features
JOIN training_runs USING (run_id)
JOIN target_correlation USING (series_id, feature)
WHERE selected AND abs_corr > 0.05
