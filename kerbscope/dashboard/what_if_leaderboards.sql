-- The 30 best remaining hotspots of each scenario.
-- uses: scenario_hotspots
SELECT scenario_id, place, rank, cluster_id, impact_score, point_count
FROM scenario_hotspots
WHERE NOT is_removed AND place <= 30
