-- uses: alert_episodes
-- Lists every look at every incident, which the query itself avoids.
WITH spans AS (
    SELECT
        alert_name, series_id, feature_name,
        epoch_us(TIMESTAMPTZ '2025-03-21 00:00:00+00') AS cut_off,
        epoch_us(fired_at) AS since,
        coalesce(epoch_us(resolved_at), cut_off + 1) AS until,
        coalesce(max(until) OVER earlier < since, true) AS begins
    FROM alert_episodes
    WINDOW earlier AS (
        PARTITION BY alert_name, series_id ORDER BY fired_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), placed AS (
    SELECT *, max(since) FILTER (begins) OVER (PARTITION BY alert_name, series_id ORDER BY since) AS incident
    FROM spans
), looks AS (
    SELECT
        alert_name, series_id, incident,
        unnest(generate_series(incident + 30000000, least(max(until) + 179999999, max(cut_off)), 180000000)) AS look
    FROM placed
    GROUP BY alert_name, series_id, incident
    HAVING max(until) > incident + 30000000
), seen AS (
    SELECT
        alert_name, series_id, incident, look,
        list_sort(list(feature_name) FILTER (since <= look AND look < until)) AS firing
    FROM looks
    JOIN placed USING (alert_name, series_id, incident)
    GROUP BY alert_name, series_id, incident, look
), changes AS (
    SELECT *, firing IS DISTINCT FROM lag(firing) OVER incidents AS differs
    FROM seen
    WINDOW incidents AS (PARTITION BY alert_name, series_id, incident ORDER BY look)
)
SELECT
    alert_name, series_id,
    timezone('UTC', make_timestamp(incident)) AS incident_start,
    timezone('UTC', make_timestamp(look)) AS notice_at,
    CASE
        WHEN look = incident + 30000000 THEN 'first'
        WHEN firing IS NULL THEN 'resolved'
        WHEN differs THEN 'changed'
        ELSE 'repeat'
    END AS kind,
    coalesce(len(firing), 0)::INTEGER AS n_firing
FROM changes
WINDOW incidents AS (PARTITION BY alert_name, series_id, incident ORDER BY look)
QUALIFY (look - max(look) FILTER (differs) OVER incidents) % (20 * 86400000000) = 0
