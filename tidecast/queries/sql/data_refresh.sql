-- uses: reloaded_market, reloaded_prices, reloaded_macro
WITH matched AS (
    SELECT 1 AS step, stored.trade_date AS stored_date, batch.trade_date AS batch_date
    FROM market_metrics AS stored FULL JOIN reloaded_market AS batch USING (series_id, trade_date)
    UNION ALL
    SELECT 2, stored.trade_date, batch.trade_date
    FROM price_history AS stored FULL JOIN reloaded_prices AS batch USING (series_id, trade_date)
    UNION ALL
    SELECT 3, stored.trade_date, batch.trade_date
    FROM macro_metrics AS stored FULL JOIN reloaded_macro AS batch USING (trade_date)
)
SELECT
    table_name, step,
    count(batch_date) FILTER (stored_date IS NULL) AS n_inserted,
    count(batch_date) FILTER (stored_date IS NOT NULL) AS n_replaced,
    count(stored_date) FILTER (batch_date IS NULL) AS n_kept,
    count(coalesce(stored_date, batch_date)) AS n_rows,
    max(coalesce(stored_date, batch_date)) AS last_date
FROM (VALUES ('market_metrics', 1), ('price_history', 2), ('macro_metrics', 3)) AS steps(table_name, step)
LEFT JOIN matched USING (step)
GROUP BY table_name, step
