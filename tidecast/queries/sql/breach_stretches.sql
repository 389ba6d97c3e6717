-- uses: sample_levels
WITH held AS (
    SELECT *, least(lead(sampled_at) OVER track, sampled_at + to_seconds(max_age_s)) AS held_until
    FROM sample_levels
    WINDOW track AS (PARTITION BY alert_name, series_id, feature_name ORDER BY sampled_at)
), marked AS (
    SELECT *, lag(held_until) OVER track IS DISTINCT FROM sampled_at AS begins
    FROM held
    WHERE breached
    WINDOW track AS (PARTITION BY alert_name, series_id, feature_name ORDER BY sampled_at)
), placed AS (
    SELECT *, max(sampled_at) FILTER (begins) OVER track AS pending_at, pending_at + to_seconds(for_s) AS due_at
    FROM marked
    WINDOW track AS (PARTITION BY alert_name, series_id, feature_name ORDER BY sampled_at)
)
SELECT
    alert_name, series_id, feature_name, pending_at,
    IF(max(held_until) > due_at AND due_at <= cut_off, due_at, NULL) AS fired_at,
    IF(max(held_until) <= cut_off, max(held_until), NULL) AS ended_at,
    arg_max(level, sampled_at) FILTER (sampled_at <= due_at) AS fired_level
FROM placed
GROUP BY alert_name, series_id, feature_name, pending_at, due_at, cut_off
