-- uses: monthly_feature_table
SELECT
    * EXCLUDE (spot_close_change, spot_close_change_lag_6, spot_close_change_lag_12),
    lead(spot_close_change) OVER (PARTITION BY series_id ORDER BY trade_date) AS spot_close_change_next,
    IF(trade_date < DATE '2024-10-01', 'train', 'test') AS split_name
FROM monthly_feature_table
QUALIFY spot_close_change_next IS NOT NULL AND trade_date BETWEEN DATE '2021-10-01' AND DATE '2025-01-31'
