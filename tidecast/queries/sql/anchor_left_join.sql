-- uses: indicator_normalize
SELECT *
FROM (SELECT trade_date, quote_value AS fed_rate FROM indicator_normalize WHERE symbol = 'DFF')
LEFT JOIN (SELECT trade_date, quote_value AS sp500_index FROM indicator_normalize WHERE symbol = '^GSPC')
    USING (trade_date)
LEFT JOIN (SELECT trade_date, quote_value AS vix_index FROM indicator_normalize WHERE symbol = '^VIX')
    USING (trade_date)
LEFT JOIN (SELECT trade_date, quote_value AS dxy_index FROM indicator_normalize WHERE symbol = 'DX-Y.NYB')
    USING (trade_date)
