-- The ranked hotspots of each station.
-- uses: scoped_ranking
SELECT scope[9:] AS police_station, cluster_id, rank, centroid_lat, centroid_lon,
       point_count, grid_cell_count, distinct_days, betweenness_centrality, capacity_loss_proxy,
       impact_score
FROM scoped_ranking
WHERE scope LIKE 'station %'
