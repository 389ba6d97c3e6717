-- uses: monthly_levels
SELECT series_id, trade_date, spot_high_low_range, futures_high_low_range FROM monthly_levels
