-- uses: training_values
SELECT feature, count(*) AS n_pairs, abs(corr(value, label)) AS abs_corr
FROM training_values
WHERE isfinite(value) AND isfinite(label)
GROUP BY feature
HAVING count(DISTINCT value) > 1 AND count(DISTINCT label) > 1 AND abs_corr > 0.05
