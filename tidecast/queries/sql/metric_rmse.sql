-- uses: regression_metrics
SELECT
    run_id,
    max(rmse) FILTER (split_name = 'train') AS train_rmse,
    max(rmse) FILTER (split_name = 'test') AS test_rmse
FROM regression_metrics
GROUP BY run_id
