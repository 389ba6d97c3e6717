-- Each distinct finite sample through the cut-off, once for every rule on its metric.
SELECT *, TIMESTAMPTZ '2025-03-21 00:00:00+00' AS cut_off
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM metric_samples)
JOIN alert_rules USING (metric)
WHERE isfinite(metric_value) AND sampled_at <= cut_off
