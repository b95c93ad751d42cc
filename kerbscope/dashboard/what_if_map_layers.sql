-- The markers of the 250 best remaining hotspots of each scenario.
-- uses: scenario_hotspots
SELECT scenario_id, cluster_id, rank, centroid_lat, centroid_lon, impact_score, point_count,
       distinct_days, betweenness_centrality,
       CASE WHEN s < 0.33e0 THEN 'low' WHEN s < 0.66e0 THEN 'medium' ELSE 'high' END AS band,
       6 + 16 * s AS marker_radius, center_lat, center_lon
FROM (
    SELECT *, avg(centroid_lat) OVER w AS center_lat, avg(centroid_lon) OVER w AS center_lon,
           coalesce((impact_score - min(impact_score) OVER w)
                    / nullif(max(impact_score) OVER w - min(impact_score) OVER w, 0), 0) AS s
    FROM scenario_hotspots
    WHERE NOT is_removed AND place <= 250
    WINDOW w AS (PARTITION BY scenario_id)
)
