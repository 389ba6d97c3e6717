-- uses: utc_trade_date
SELECT
    symbol, trade_date,
    CASE symbol
        WHEN 'DFF' THEN 'fed_rate'
        WHEN '^GSPC' THEN 'sp500_index'
        WHEN '^VIX' THEN 'vix_index'
        WHEN 'DX-Y.NYB' THEN 'dxy_index'
    END AS indicator,
    quote_id,
    IF(isfinite(quote_value), quote_value, NULL) AS quote_value
FROM utc_trade_date
JOIN indicator_quotes USING (quote_id, symbol)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
