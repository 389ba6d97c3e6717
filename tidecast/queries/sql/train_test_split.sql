-- uses: finite_prices
SELECT *, IF(trade_date < DATE '2024-10-01', 'train', 'test') AS split_name
FROM finite_prices
WHERE trade_date BETWEEN DATE '2021-10-01' AND DATE '2025-01-31'
