-- Each distinct position's nearest and fourth nearest other, by comparing all of them.
-- uses: clean_events
WITH points AS (
    SELECT min(source_order) AS first_source_order, latitude, longitude, count(*) AS event_count
    FROM clean_events GROUP BY latitude, longitude
), closest AS (
    SELECT a.first_source_order,
           min(2 * 6371.0088e0 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2))), 4) AS km
    FROM points a JOIN points b ON a.first_source_order <> b.first_source_order
    GROUP BY ALL
)
SELECT points.*, km[1] AS nearest_km, km[4] AS fourth_nearest_km
FROM points LEFT JOIN closest USING (first_source_order)
