-- The betweenness of each hotspot of the city.
-- uses: scoped_centrality
SELECT cluster_id, betweenness_centrality FROM scoped_centrality WHERE scope = 'city'
