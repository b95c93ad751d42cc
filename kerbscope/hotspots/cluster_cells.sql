-- The city's cells with their cluster.
-- uses: scoped_clusters
SELECT grid_row, grid_col, latitude, longitude, violation_count,
       neighbour_count, is_core, cluster_id
FROM scoped_clusters
WHERE scope = 'city'
