-- uses: monthly_base_features
WITH lagged AS (
    SELECT
        *,
        lag(COLUMNS('^(spot|futures|fed|sp500|vix|dxy|premium)_.*'), 6) OVER months AS '\0_lag_6',
        lag(COLUMNS('^(spot|futures|fed|sp500|vix|dxy|premium)_.*'), 12) OVER months AS '\0_lag_12'
    FROM monthly_base_features
    WINDOW months AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT * FROM lagged WHERE COLUMNS(*) IS NOT NULL
