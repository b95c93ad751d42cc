-- The markers of the 200 busiest hotspots.
-- uses: detect_hotspots
SELECT cluster_id, centroid_lat, centroid_lon, point_count,
       greatest(4, least(22, sqrt(point_count) / 4)) AS marker_radius,
       format('Cluster {}: {} events', cluster_id, point_count) AS caption,
       avg(centroid_lat) OVER () AS center_lat,
       avg(centroid_lon) OVER () AS center_lon
FROM detect_hotspots
ORDER BY point_count DESC, cluster_id
LIMIT 200
