-- The visits of every request in order. The standing plan of the city has a null request_id.
-- uses: scoped_ranking
WITH RECURSIVE plans AS (
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS plan,
           coalesce('station ' || police_station, 'city') AS scope,
           coalesce(top_k, 30) AS top_k, coalesce(units, 3) AS units, start_lat, start_lon,
           start_lat BETWEEN 12.7e0 AND 13.2e0 AND start_lon BETWEEN 77.3e0 AND 77.8e0
               AND concat(start_lat, start_lon) NOT LIKE '%nan%' AS has_start
    FROM (FROM patrol_requests UNION ALL BY NAME SELECT NULL::BIGINT AS request_id)
), centres AS (
    SELECT scope, favg(centroid_lat) AS lat, favg(centroid_lon) AS lon
    FROM scoped_ranking GROUP BY ALL
), dealt AS (
    SELECT plan, ((rank - 1) % units + 1)::INTEGER AS route_id, r.*
    FROM plans JOIN scoped_ranking r USING (scope)
    WHERE rank <= top_k AND units >= 1
), visits(plan, route_id, visited, lat, lon, score, leg_km) AS (
    SELECT DISTINCT plan, route_id, []::BIGINT[],
           if(has_start, start_lat, lat), if(has_start, start_lon, lon), 0e0, 0e0
    FROM dealt JOIN plans USING (plan, scope) JOIN centres USING (scope)
    UNION ALL
    SELECT plan, route_id, list_append(visited, cluster_id),
           centroid_lat, centroid_lon, impact_score,
           2 * 6371e0 * asin(sqrt(
               pow(sin(radians(centroid_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(centroid_lat))
               * pow(sin(radians(centroid_lon - lon) / 2), 2))) AS km
    FROM visits JOIN dealt USING (plan, route_id)
    WHERE NOT list_contains(visited, cluster_id)
    QUALIFY row_number() OVER (
        PARTITION BY plan, route_id ORDER BY km / greatest(impact_score, 1e-3), rank) = 1
)
SELECT request_id, route_id, len(visited)::INTEGER AS stop_order, visited[-1] AS cluster_id,
       lat AS centroid_lat, lon AS centroid_lon, score AS impact_score, leg_km
FROM visits JOIN plans USING (plan)
WHERE len(visited) > 0
