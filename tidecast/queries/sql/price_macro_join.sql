-- uses: finite_prices, finite_macro
SELECT * FROM finite_prices LEFT JOIN finite_macro USING (trade_date)
