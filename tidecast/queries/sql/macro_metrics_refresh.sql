-- uses: reloaded_macro, finite_macro
SELECT * FROM reloaded_macro
UNION ALL BY NAME
SELECT * FROM finite_macro ANTI JOIN reloaded_macro USING (trade_date)
