-- The hotspots of each scope.
-- uses: scoped_clusters
SELECT scope, cluster_id,
       favg(latitude) AS centroid_lat,
       favg(longitude) AS centroid_lon,
       sum(violation_count)::BIGINT AS point_count,
       count(*) AS grid_cell_count,
       max(distinct_days) AS distinct_days,
       avg(no_junction_share) AS no_junction_share,
       min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon,
       sqrt(pow(111 * (max_lat - min_lat), 2) + pow(102 * (max_lon - min_lon), 2))
           AS spatial_extent_km
FROM scoped_clusters
WHERE cluster_id >= 0
GROUP BY scope, cluster_id
