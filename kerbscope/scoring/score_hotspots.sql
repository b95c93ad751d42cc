-- The city's ranked hotspots.
-- uses: detect_hotspots, scoped_ranking
SELECT h.*, betweenness_centrality, capacity_loss_proxy, density_norm, capacity_loss_norm,
       centrality_norm, recurrence_norm, impact_score, rank
FROM detect_hotspots h JOIN scoped_ranking USING (cluster_id)
WHERE scope = 'city'
