-- uses: cv_score
WITH winners AS (
    SELECT run_id, trial, score, count(*) OVER (PARTITION BY run_id) AS n_scored
    FROM cv_score
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(score, 9), trial) = 1
), logged AS (
    SELECT winners.*, series_id, list_filter(trials, lambda entry: entry.trial = winners.trial)[1] AS entry
    FROM winners
    JOIN training_runs USING (run_id)
)
SELECT * EXCLUDE (entry), entry.model_family, entry.params FROM logged
