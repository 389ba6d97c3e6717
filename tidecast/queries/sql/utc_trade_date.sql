WITH zoned AS MATERIALIZED (
    SELECT DISTINCT * FROM indicator_quotes WHERE coalesce(tz_name, 'UTC') IN (SELECT name FROM pg_timezone_names())
)
SELECT quote_id, symbol, tz_name, timezone('UTC', timezone(coalesce(tz_name, 'UTC'), quoted_at))::DATE AS trade_date
FROM zoned
