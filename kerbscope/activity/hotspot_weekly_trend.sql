-- Each hotspot's events per week.
-- uses: hotspot_events, detect_hotspots
WITH dated AS (
    SELECT cluster_id, event_date, date_trunc('week', event_date)::DATE AS week
    FROM hotspot_events WHERE event_date IS NOT NULL
), slots AS (
    SELECT cluster_id, week_start
    FROM detect_hotspots, (SELECT DISTINCT week AS week_start FROM dated)
)
SELECT cluster_id, week_start,
       count(*) FILTER (week = week_start) AS violation_events,
       count(DISTINCT event_date) FILTER (week = week_start) AS active_days,
       count(*) FILTER (week = week_start - 7) AS previous_week_events,
       count(*) FILTER (week BETWEEN week_start - 21 AND week_start) / 4 AS four_week_mean
FROM slots LEFT JOIN dated USING (cluster_id)
GROUP BY ALL
