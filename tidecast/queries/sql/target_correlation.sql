-- uses: training_values
WITH pairs AS (
    SELECT series_id, feature, IF(isfinite(value + label), value, NULL) AS x, IF(x IS NULL, NULL, label) AS y
    FROM training_values
    WHERE feature <> 'spot_close_change_next'
)
SELECT
    series_id, feature, count(x) AS n_pairs,
    IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, abs(corr(x, y)), NULL) AS abs_corr
FROM pairs
GROUP BY series_id, feature
