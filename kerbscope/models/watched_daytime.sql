-- Each hotspot's daytime under the watch of a logged duty, and its events in that time.
-- uses: hotspot_events, cluster_cells, text_instants
WITH watches AS (
    SELECT DISTINCT cluster_id, a.instant AS began, b.instant AS ended
    FROM device_duties d
    JOIN text_instants a ON a.text = started_at
    JOIN text_instants b ON b.text = ended_at
    JOIN cluster_cells c ON cluster_id >= 0 AND radius_km >= 2 * 6371.0088e0 * asin(sqrt(
        pow(sin(radians(c.latitude - d.latitude) / 2), 2)
        + cos(radians(d.latitude)) * cos(radians(c.latitude))
        * pow(sin(radians(c.longitude - d.longitude) / 2), 2)))
    WHERE device_id IS NOT NULL AND b.instant > a.instant
      AND concat(d.latitude, d.longitude, radius_km) NOT LIKE '%nan%'
), trimmed AS (
    SELECT cluster_id, ended, greatest(began, max(ended) OVER (
        PARTITION BY cluster_id ORDER BY began
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
    FROM watches
), days AS (
    SELECT DISTINCT event_date + INTERVAL 9 HOUR AS dawn, event_date + INTERVAL 18 HOUR AS dusk
    FROM hotspot_events WHERE event_date IS NOT NULL
), spans AS (
    SELECT cluster_id, greatest(since, dawn) AS since, least(ended, dusk) AS ended
    FROM trimmed JOIN days ON since < dusk AND ended > dawn AND since < ended
), parts AS (
    SELECT cluster_id, day(since) % 4 = 0 AS is_withheld,
           epoch_us(ended) - epoch_us(since) AS micros, 0 AS events
    FROM spans
    UNION ALL
    SELECT cluster_id, day(since) % 4 = 0, 0, 1
    FROM spans JOIN hotspot_events USING (cluster_id)
    WHERE created_datetime >= since AND created_datetime < ended
    UNION ALL
    SELECT cluster_id, true, 0, 0 FROM cluster_cells WHERE cluster_id >= 0
)
SELECT cluster_id, sum(micros) / 3.6e9 AS watched_hours,
       9 * (SELECT count(*) FROM days) - sum(micros) / 3.6e9 AS unwatched_hours,
       sum(events)::BIGINT AS watched_events,
       sum(micros) FILTER (is_withheld) / 3.6e9 AS withheld_hours,
       (sum(events) FILTER (is_withheld))::BIGINT AS withheld_events
FROM parts
GROUP BY cluster_id
