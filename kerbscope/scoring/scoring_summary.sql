-- The size of the network, the weights and the top hotspot.
-- uses: score_hotspots, hotspot_graph
SELECT (SELECT count(*) FROM score_hotspots) AS ranked_hotspots,
       (SELECT count(*) FROM score_hotspots) AS graph_nodes,
       (SELECT count(*) FROM hotspot_graph) AS graph_edges,
       0.25e0 AS weight_density, 0.2e0 AS weight_capacity_loss,
       0.35e0 AS weight_centrality, 0.2e0 AS weight_recurrence,
       cluster_id AS top_cluster_id,
       centroid_lat AS top_centroid_lat, centroid_lon AS top_centroid_lon,
       point_count AS top_point_count,
       betweenness_centrality AS top_betweenness_centrality,
       impact_score AS top_impact_score
FROM score_hotspots
WHERE rank = 1
