-- uses: regression_metrics
SELECT
    run_id,
    max(r2) FILTER (split_name = 'train') AS train_r2,
    max(r2) FILTER (split_name = 'test') AS test_r2
FROM regression_metrics
GROUP BY run_id
