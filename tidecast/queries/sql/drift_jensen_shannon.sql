-- uses: snapshot_flatten
WITH classes AS (
    SELECT
        series_id,
        count(*) FILTER (trade_date < DATE '2025-03-08') AS earlier,
        count(*) FILTER (trade_date >= DATE '2025-03-08') AS later
    FROM snapshot_flatten
    WHERE fear_greed_cls IS NOT NULL
    GROUP BY series_id, fear_greed_cls
), shares AS (
    SELECT
        series_id,
        (sum(earlier) OVER (PARTITION BY series_id))::BIGINT AS n_baseline,
        (sum(later) OVER (PARTITION BY series_id))::BIGINT AS n_current,
        earlier / n_baseline AS p, later / n_current AS q, (p + q) / 2 AS m
    FROM classes
    QUALIFY n_baseline > 0 AND n_current > 0
)
SELECT
    series_id, n_baseline, n_current, count(*)::INTEGER AS n_classes,
    sqrt(greatest(0, sum(IF(p > 0, p * ln(p / m), 0) + IF(q > 0, q * ln(q / m), 0)) / 2)) AS drift_score,
    drift_score >= 0.1 AS drifted
FROM shares
GROUP BY series_id, n_baseline, n_current
