-- uses: monthly_levels
WITH padded AS (
    SELECT
        series_id AS series, trade_date AS month,
        last_value(COLUMNS(* EXCLUDE (series_id, trade_date)) IGNORE NULLS)
            OVER (PARTITION BY series_id ORDER BY trade_date)
    FROM monthly_levels
), changes AS (
    SELECT
        series AS series_id, month AS trade_date,
        coalesce(nullif(100 * (COLUMNS('.*_.*') / (lag(COLUMNS('.*_.*')) OVER months + 0) - 1), 'NaN'::DOUBLE), 0)
            AS '\0_change'
    FROM padded
    WINDOW months AS (PARTITION BY series ORDER BY month)
)
SELECT * FROM monthly_levels JOIN changes USING (series_id, trade_date)
