-- The routes of every request.
-- uses: requested_stops
SELECT request_id, route_id,
       count(*) AS hotspot_count,
       sum(impact_score) AS coverage_score,
       sum(leg_km) AS distance_km,
       string_agg(cluster_id, ' -> ' ORDER BY stop_order) AS hotspot_sequence
FROM requested_stops
WHERE request_id IS NOT NULL
GROUP BY ALL
