-- Each noise cell against all hotspots.
-- uses: cluster_cells, detect_hotspots
WITH compared AS (
    SELECT grid_row, grid_col, violation_count, h.cluster_id, point_count,
           2 * 6371.0088e0 * asin(sqrt(
               pow(sin(radians(centroid_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(centroid_lat))
               * pow(sin(radians(centroid_lon - longitude) / 2), 2))) AS km
    FROM cluster_cells c LEFT JOIN detect_hotspots h ON true
    WHERE c.cluster_id < 0
)
SELECT grid_row, grid_col, violation_count,
       first(cluster_id ORDER BY km, cluster_id) AS nearest_cluster_id,
       min(km) AS distance_km,
       count(*) FILTER (point_count < violation_count) AS smaller_hotspots
FROM compared
GROUP BY ALL
