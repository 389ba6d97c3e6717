-- uses: price_macro_join
WITH filled AS (
    SELECT
        series_id, date_trunc('month', trade_date) AS period,
        last_value(COLUMNS(* EXCLUDE (series_id, trade_date))::DOUBLE IGNORE NULLS)
            OVER (PARTITION BY series_id ORDER BY trade_date)
    FROM price_macro_join
    WHERE trade_date BETWEEN DATE '2020-09-01' AND DATE '2025-02-28'
), spine AS (
    SELECT series_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
    FROM filled
    GROUP BY series_id
), means AS (
    SELECT
        series_id, last_day(period) AS trade_date,
        least(
            greatest(favg(COLUMNS(* EXCLUDE (series_id, period))), min(COLUMNS(* EXCLUDE (series_id, period)))),
            max(COLUMNS(* EXCLUDE (series_id, period)))
        )
    FROM spine
    LEFT JOIN filled USING (series_id, period)
    GROUP BY series_id, period
)
SELECT
    *,
    100 * (futures_close - spot_close) / nullif(spot_close, 0) AS premium_rate,
    spot_high - spot_low AS spot_high_low_range,
    futures_high - futures_low AS futures_high_low_range
FROM means
