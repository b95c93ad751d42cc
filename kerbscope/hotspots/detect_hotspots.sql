-- The city's hotspots with all their figures.
-- uses: scoped_hotspots, cluster_cells, build_features
SELECT cluster_id, centroid_lat, centroid_lon, point_count, grid_cell_count, unique_records,
       distinct_days, unique_vehicles, daytime_count, overnight_count, evening_count,
       no_junction_share, min_lat, max_lat, min_lon, max_lon, spatial_extent_km
FROM scoped_hotspots
JOIN (
    SELECT cluster_id,
           sum(unique_records)::BIGINT AS unique_records,
           sum(unique_vehicles)::BIGINT AS unique_vehicles,
           sum(daytime_count)::BIGINT AS daytime_count,
           sum(overnight_count)::BIGINT AS overnight_count,
           sum(evening_count)::BIGINT AS evening_count
    FROM cluster_cells JOIN build_features USING (grid_row, grid_col)
    GROUP BY cluster_id
) USING (cluster_id)
WHERE scope = 'city'
