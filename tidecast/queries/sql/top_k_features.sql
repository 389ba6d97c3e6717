-- uses: ensemble_importance
SELECT
    run_id, feature, importance,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 12) DESC, feature))::INTEGER AS importance_rank,
    importance_rank <= 20 AND importance >= 0.001 AS selected,
    importance_rank <= 5 AS monitored
FROM ensemble_importance
QUALIFY selected OR monitored
