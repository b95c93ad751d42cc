-- The hotspots on the fine grid.
-- uses: scoped_hotspots
SELECT cluster_id, centroid_lat, centroid_lon, point_count, grid_cell_count, distinct_days,
       spatial_extent_km
FROM scoped_hotspots
WHERE scope = 'kerb'
