-- uses: anchor_left_join
SELECT trade_date, fed_rate, IF(trade_date <= DATE '2025-03-19', COLUMNS('.*_index$'), NULL) AS '\0'
FROM anchor_left_join
WHERE trade_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-20'
