-- uses: watched_samples
SELECT
    *,
    count(*) OVER recent AS n_samples,
    avg(metric_value) OVER recent AS window_mean,
    IF(window_s > 0, round(window_mean, 9), metric_value) AS level,
    comparison = '<' AND level < threshold OR comparison = '>' AND level > threshold AS breached
FROM watched_samples
WINDOW recent AS (
    PARTITION BY alert_name, series_id, feature_name
    ORDER BY epoch_us(sampled_at)
    RANGE BETWEEN greatest(window_s::BIGINT * 1000000 - 1, 0) PRECEDING AND CURRENT ROW
)
