-- uses: monthly_base_features
WITH long AS (
    SELECT *
    FROM monthly_base_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (series_id, trade_date))))
), pairs AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b,
        IF(isfinite(a.value + b.value), a.value, NULL) AS x, IF(x IS NULL, NULL, b.value) AS y
    FROM long AS a
    JOIN long AS b USING (series_id, trade_date)
    WHERE a.feature < b.feature
)
SELECT
    feature_a, feature_b, count(x) AS n_pairs,
    IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY feature_a, feature_b
