WITH folds AS (
    SELECT
        run_id, trial, fold, count(*) AS n_rows,
        avg((y_true - y_pred) * (y_true - y_pred)) AS mse,
        bool_and(coalesce(isfinite(y_true) AND isfinite(y_pred), false)) AS is_usable
    FROM (SELECT DISTINCT * FROM run_predictions)
    WHERE split_name = 'cv' AND trial IS NOT NULL AND fold IS NOT NULL
    GROUP BY run_id, trial, fold
)
SELECT
    run_id, trial, count(*)::INTEGER AS n_folds, sum(n_rows)::BIGINT AS n_rows,
    IF(bool_and(is_usable), avg(sqrt(mse)), NULL) AS score
FROM folds
GROUP BY run_id, trial
