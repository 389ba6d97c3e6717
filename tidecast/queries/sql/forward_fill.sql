-- uses: numeric_sanitize
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY trade_date) FROM numeric_sanitize
