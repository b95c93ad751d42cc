-- The 30 top-ranked hotspots.
-- uses: score_hotspots
SELECT rank, cluster_id, impact_score, point_count, betweenness_centrality, capacity_loss_proxy,
       distinct_days, no_junction_share
FROM score_hotspots
WHERE rank <= 30
