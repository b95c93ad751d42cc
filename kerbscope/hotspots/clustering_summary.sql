-- The clustering parameters and cell counts.
-- uses: cluster_cells
SELECT 'DBSCAN_haversine' AS clusterer, 12e-2 AS eps_km, 3 AS min_samples,
       count(*) AS input_grid_cells,
       count(*) FILTER (cluster_id >= 0) AS clustered_grid_cells,
       count(*) FILTER (cluster_id < 0) AS noise_grid_cells,
       count(DISTINCT cluster_id) FILTER (cluster_id >= 0) AS hotspot_count
FROM cluster_cells
