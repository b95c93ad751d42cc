-- The markers of the patrol stops.
-- uses: patrol_stops
SELECT 'Route ' || route_id AS route_label, stop_order, cluster_id, centroid_lat, centroid_lon,
       impact_score,
       CASE WHEN s < 0.33e0 THEN 'low' WHEN s < 0.66e0 THEN 'medium' ELSE 'high' END AS band,
       6 + 16 * s AS marker_radius, center_lat, center_lon
FROM (
    SELECT *, avg(centroid_lat) OVER w AS center_lat, avg(centroid_lon) OVER w AS center_lon,
           coalesce((impact_score - min(impact_score) OVER w)
                    / nullif(max(impact_score) OVER w - min(impact_score) OVER w, 0), 0) AS s
    FROM patrol_stops
    WINDOW w AS ()
)
