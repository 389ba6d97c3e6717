SELECT series_id, run_id
FROM training_runs
WHERE ended_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ended_at DESC, run_id DESC) = 1
