WITH errors AS (
    SELECT *, y_true - y_pred AS error, y_true - avg(y_true) OVER (PARTITION BY run_id, split_name) AS deviation
    FROM (SELECT DISTINCT * FROM run_predictions)
    WHERE split_name IN ('train', 'test') AND isfinite(y_true) AND isfinite(y_pred)
)
SELECT
    run_id, split_name, count(*) AS n_rows,
    sqrt(avg(error * error)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN count(DISTINCT y_true) = 1 THEN IF(bool_and(error = 0), 1, 0)
        ELSE 1 - sum(error * error) / sum(deviation * deviation)
    END AS r2,
    100 * avg(2 * abs(error) / (abs(y_true) + abs(y_pred) + 1e-10)) AS smape
FROM errors
GROUP BY run_id, split_name
