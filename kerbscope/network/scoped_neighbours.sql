-- Each hotspot's four nearest others in its scope, by comparing all of them.
-- uses: scoped_hotspots
SELECT a.scope, a.cluster_id AS src, b.cluster_id AS dst,
       2 * 6371.0088e0 * asin(sqrt(
           pow(sin(radians(b.centroid_lat - a.centroid_lat) / 2), 2)
           + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
           * pow(sin(radians(b.centroid_lon - a.centroid_lon) / 2), 2))) AS distance_km,
       (row_number() OVER (PARTITION BY a.scope, src ORDER BY distance_km, dst))::INTEGER AS nn_rank
FROM scoped_hotspots a JOIN scoped_hotspots b ON a.scope = b.scope AND a.cluster_id <> b.cluster_id
QUALIFY nn_rank <= 4
