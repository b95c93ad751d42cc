-- The ranked hotspots of the latest period.
-- uses: scoped_ranking
SELECT cluster_id, rank, centroid_lat, centroid_lon, point_count, distinct_days,
       betweenness_centrality, impact_score
FROM scoped_ranking
WHERE scope = 'period'
