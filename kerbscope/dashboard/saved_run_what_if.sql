-- The 250 best remaining hotspots after clearing one of the top 50, or none.
-- uses: score_hotspots
WITH choices AS (
    SELECT cluster_id AS removed_cluster_id, impact_score AS removed_score
    FROM score_hotspots WHERE rank <= 50
    UNION ALL
    SELECT NULL, 0
), shown AS (
    SELECT *, row_number() OVER (PARTITION BY removed_cluster_id ORDER BY rank)::INTEGER AS place
    FROM choices JOIN score_hotspots ON cluster_id IS DISTINCT FROM removed_cluster_id
    QUALIFY place <= 250
)
SELECT removed_cluster_id, removed_score, place, place <= 30 AS on_leaderboard, cluster_id, rank,
       centroid_lat, centroid_lon, impact_score, point_count, distinct_days, betweenness_centrality,
       capacity_loss_proxy, no_junction_share,
       CASE WHEN s < 0.33e0 THEN 'low' WHEN s < 0.66e0 THEN 'medium' ELSE 'high' END AS band,
       6 + 16 * s AS marker_radius, center_lat, center_lon
FROM (
    SELECT *, avg(centroid_lat) OVER w AS center_lat, avg(centroid_lon) OVER w AS center_lon,
           coalesce((impact_score - min(impact_score) OVER w)
                    / nullif(max(impact_score) OVER w - min(impact_score) OVER w, 0), 0) AS s
    FROM shown
    WINDOW w AS (PARTITION BY removed_cluster_id)
)
