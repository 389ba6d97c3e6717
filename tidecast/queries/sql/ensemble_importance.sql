WITH entries AS (
    SELECT *, (count(DISTINCT bag_member) OVER (PARTITION BY run_id))::INTEGER AS n_members
    FROM (SELECT run_id, unnest(importances, recursive := true) FROM training_runs)
    WHERE bag_member IS NOT NULL AND feature IS NOT NULL
)
SELECT run_id, feature, n_members, sum(IF(isfinite(importance), importance, 0)) / n_members AS importance
FROM entries
GROUP BY run_id, feature, n_members
