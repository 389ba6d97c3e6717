-- uses: finite_prices
WITH days AS (
    SELECT * EXCLUDE (trade_date), trade_date AS day, year(trade_date) AS period FROM finite_prices
), spine AS (
    SELECT series_id, unnest(generate_series(min(period), max(period))) AS period FROM days GROUP BY series_id
)
SELECT series_id, make_date(period, 12, 31) AS trade_date, count(day) AS n_days, avg(COLUMNS('^(spot|futures)_'))
FROM spine
LEFT JOIN days USING (series_id, period)
GROUP BY series_id, period
