-- uses: finite_prices
SELECT * FROM finite_prices WHERE trade_date BETWEEN DATE '2024-10-01' AND DATE '2025-01-31'
