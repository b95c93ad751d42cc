-- The shifts of each device.
-- uses: hotspot_events, score_hotspots
WITH tickets AS (
    SELECT DISTINCT source_order, device_id, created_datetime, latitude, longitude, cluster_id
    FROM hotspot_events WHERE device_id IS NOT NULL AND created_datetime IS NOT NULL
), steps AS (
    SELECT *, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon,
           (created_datetime <= lag(created_datetime) OVER w + INTERVAL 60 MINUTE) IS NOT TRUE
               AS is_first
    FROM tickets
    WINDOW w AS (PARTITION BY device_id ORDER BY created_datetime, source_order)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_first) OVER (
               PARTITION BY device_id ORDER BY created_datetime, source_order) AS shift_no,
           2 * 6371e0 * asin(sqrt(
               pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude))
               * pow(sin(radians(longitude - lon) / 2), 2))) AS km
    FROM steps
), scored AS (
    SELECT n.*,
           if(row_number() OVER (PARTITION BY device_id, shift_no, cluster_id) = 1,
              impact_score, NULL) AS score
    FROM numbered n LEFT JOIN score_hotspots USING (cluster_id)
)
SELECT device_id, shift_no,
       min(created_datetime) AS started_at,
       max(created_datetime) AS ended_at,
       count(*) AS tickets,
       sum(if(is_first, 0, km)) AS distance_km,
       count(score) AS hotspot_count,
       coalesce(sum(score), 0) AS coverage_score
FROM scored
GROUP BY ALL
