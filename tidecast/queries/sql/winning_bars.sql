SELECT series_id, bar_date AS trade_date, market, list_filter([COLUMNS('_price$')], lambda x: isfinite(x))[1], volume
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY series_id, market, bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
