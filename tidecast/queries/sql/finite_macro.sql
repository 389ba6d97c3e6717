SELECT trade_date, list_filter([COLUMNS('_(rate|index)$')], lambda x: isfinite(x))[1]
FROM macro_metrics
