-- The shortest paths from the hotspot nearest to the depot.
-- uses: scoped_paths, detect_hotspots
WITH depot AS (
    SELECT favg(centroid_lat) AS lat, favg(centroid_lon) AS lon FROM detect_hotspots
), nearest AS (
    SELECT cluster_id AS origin, 'city' AS scope
    FROM detect_hotspots, depot
    ORDER BY 2 * 6371.0088e0 * asin(sqrt(
        pow(sin(radians(centroid_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(centroid_lat))
        * pow(sin(radians(centroid_lon - lon) / 2), 2))), cluster_id
    LIMIT 1
)
SELECT cluster_id, km AS network_km, hops, previous AS previous_cluster_id
FROM detect_hotspots
LEFT JOIN (FROM scoped_paths JOIN nearest USING (scope, origin)) ON node = cluster_id
