SELECT series_id, trade_date, list_filter([COLUMNS(* EXCLUDE (series_id, trade_date))], lambda x: isfinite(x))[1]
FROM market_metrics
