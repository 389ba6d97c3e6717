SELECT series_id, trade_date, list_filter([COLUMNS('^(spot|futures)_')], lambda x: isfinite(x::DOUBLE))[1]
FROM price_history
