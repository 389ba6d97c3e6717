-- uses: monthly_base_features
WITH actuals AS (
    SELECT series_id, strftime(trade_date, '%Y-%m') AS prediction_month, spot_close_change AS actual_change
    FROM monthly_base_features
    WHERE spot_close IS NOT NULL AND isfinite(spot_close_change)
)
SELECT
    run_id, series_id, prediction_month, predicted_change, actual_change,
    predicted_change - actual_change AS forecast_error
FROM training_runs
LEFT JOIN actuals USING (series_id, prediction_month)
WHERE prediction_month IS NOT NULL AND isfinite(predicted_change)
