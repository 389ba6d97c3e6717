-- uses: numeric_sanitize
WITH spine AS (
    SELECT series_id, unnest(generate_series(date_trunc('month', min(trade_date)), max(trade_date), INTERVAL 1 MONTH))
        AS period
    FROM numeric_sanitize
    GROUP BY series_id
), days AS (
    SELECT * EXCLUDE (trade_date), trade_date AS day, date_trunc('month', trade_date) AS period FROM numeric_sanitize
)
SELECT series_id, last_day(period) AS trade_date, count(day) AS n_days, avg(COLUMNS(* EXCLUDE (series_id, period, day)))
FROM spine
LEFT JOIN days USING (series_id, period)
GROUP BY series_id, period
