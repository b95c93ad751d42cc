-- The ranked hotspots of each month.
-- uses: scoped_ranking
SELECT try_cast(scope[7:] AS DATE) AS month, cluster_id, rank, centroid_lat, centroid_lon,
       point_count, grid_cell_count, distinct_days, betweenness_centrality, capacity_loss_proxy,
       impact_score
FROM scoped_ranking
WHERE scope LIKE 'month %'
