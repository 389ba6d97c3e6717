-- uses: price_macro_fill
-- Division by zero gives infinity or NaN here, as in IEEE arithmetic. Adding zero clears the sign of a zero.
SELECT
    series_id, trade_date,
    coalesce(nullif(
        100 * (COLUMNS('^(spot|futures)_.*') / (lag(COLUMNS('^(spot|futures)_.*')) OVER days + 0::DOUBLE) - 1),
        'NaN'::DOUBLE
    ), 0) AS '\0_change'
FROM price_macro_fill
WINDOW days AS (PARTITION BY series_id ORDER BY trade_date)
