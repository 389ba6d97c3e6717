-- uses: snapshot_flatten, snapshot_assemble, sentiment_bands
WITH nights(run_date) AS (
    VALUES (DATE '2025-03-21'), (DATE '2025-03-22'), (DATE '2025-03-23')
), first_nights AS (
    SELECT series_id, file_name, min(run_date) AS taken_on
    FROM snapshot_files
    JOIN nights
        ON landed_at <= timezone('Asia/Taipei', run_date::TIMESTAMP)
        AND split_part(file_name, '_', 1) <= strftime(run_date - 1, '%Y%m%d')
    WHERE starts_with(file_name, '2')
    GROUP BY ALL
), polls AS (
    SELECT
        * REPLACE (nullif(open_interest, 0) AS open_interest, nullif(leverage_ratio, 0) AS leverage_ratio),
        timezone('Asia/Taipei', polled_at)::DATE AS trade_date
    FROM snapshot_assemble
), readings AS (
    SELECT * FROM snapshot_flatten JOIN first_nights USING (series_id, file_name)
    UNION ALL BY NAME
    SELECT *, (SELECT min(run_date) FROM nights WHERE run_date > trade_date) AS taken_on FROM polls
), means AS (
    SELECT
        run_date, series_id, trade_date, count(*) FILTER (taken_on = run_date) AS n_new, count(*) AS n_snapshots,
        avg(COLUMNS('^(funding|open|leverage)_|_(value|supply|cap)$'))
    FROM readings
    JOIN nights ON taken_on <= run_date
    GROUP BY run_date, series_id, trade_date
)
SELECT means.*, fear_greed_cls
FROM means
JOIN sentiment_bands ON coalesce(fear_greed_value, 0) >= band_start AND coalesce(fear_greed_value, 0) < band_end
WHERE n_new > 0
