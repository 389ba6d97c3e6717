-- uses: snapshot_flatten
WITH kinds(horizon, side) AS (
    VALUES ('month', 'high'), ('month', 'low'), ('year', 'high'), ('year', 'low')
), limits AS (
    SELECT
        series_id, horizon, side, date_trunc(horizon, trade_date)::DATE AS period_start,
        IF(side = 'high', max(spot_high) FILTER (isfinite(spot_high)), min(spot_low) FILTER (isfinite(spot_low)))
            AS limit_price
    FROM price_history, kinds
    GROUP BY series_id, horizon, side, period_start
), readings AS (
    SELECT *, date_trunc(horizon, date_trunc(horizon, trade_date) - INTERVAL 1 DAY)::DATE AS period_start
    FROM snapshot_flatten, kinds
    WHERE spot_price IS NOT NULL
), numbered AS (
    SELECT
        *, coalesce(IF(side = 'high', spot_price > limit_price, spot_price < limit_price), false) AS broken,
        row_number() OVER (PARTITION BY series_id, horizon, side ORDER BY local_time, file_name)
            - row_number() OVER (PARTITION BY series_id, horizon, side, broken ORDER BY local_time, file_name) AS run
    FROM readings
    LEFT JOIN limits USING (series_id, horizon, side, period_start)
)
SELECT
    series_id, horizon, side, first(file_name ORDER BY local_time, file_name) AS first_file, period_start, limit_price,
    min(local_time) AS first_time, max(local_time) AS last_time, count(*) AS n_snapshots,
    IF(side = 'high', max(spot_price), min(spot_price)) AS extreme_price
FROM numbered
WHERE broken
GROUP BY series_id, horizon, side, period_start, limit_price, run
