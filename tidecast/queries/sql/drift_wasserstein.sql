-- uses: snapshot_flatten
WITH wide AS (
    SELECT
        series_id, trade_date >= DATE '2025-03-08' AS is_current,
        COLUMNS('^(spot|funding|open|leverage|usdt)_|_value$')::DOUBLE
    FROM snapshot_flatten
), steps AS (
    SELECT
        *,
        count_if(NOT is_current) OVER ascending / count_if(NOT is_current) OVER whole
            - count_if(is_current) OVER ascending / count_if(is_current) OVER whole AS height,
        lead(value, 1, value) OVER ascending - value AS width
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (series_id, is_current)) INTO NAME feature VALUE value)
    WINDOW whole AS (PARTITION BY series_id, feature), ascending AS (PARTITION BY series_id, feature ORDER BY value)
)
SELECT
    series_id, feature,
    count(*) FILTER (NOT is_current) AS n_baseline,
    count(*) FILTER (is_current) AS n_current,
    sum(abs(height) * width) AS distance,
    distance / greatest(0.001, stddev_pop(value) FILTER (NOT is_current)) AS drift_score,
    drift_score >= 0.1 AS drifted
FROM steps
GROUP BY series_id, feature
HAVING n_baseline > 0 AND n_current > 0
