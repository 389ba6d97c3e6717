-- uses: top_k_features, saved_versions
WITH chosen AS (
    SELECT run_id, list(feature ORDER BY feature) AS x_cols FROM top_k_features WHERE selected GROUP BY run_id
), written AS (
    SELECT
        series_id, timezone('UTC', started_at)::DATE AS version_date, x_cols,
        'spot_close_change' AS y_col, 'trade_date' AS time_col, run_id
    FROM training_runs
    JOIN chosen USING (run_id)
    WHERE ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, version_date ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM saved_versions ANTI JOIN written USING (series_id, version_date)
