-- uses: regression_metrics
SELECT
    run_id,
    max(smape) FILTER (split_name = 'train') AS train_smape,
    max(smape) FILTER (split_name = 'test') AS test_smape
FROM regression_metrics
GROUP BY run_id
