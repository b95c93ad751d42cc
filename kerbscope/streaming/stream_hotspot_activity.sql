-- The events that deliveries add, per hotspot and day.
-- uses: delivered_events, cluster_cells, score_hotspots
SELECT coalesce(c.cluster_id, -1) AS cluster_id, created_datetime::DATE AS event_date, rank,
       count(*) AS new_events, count(*) - count(c.cluster_id) AS unknown_cell_events
FROM delivered_events
LEFT JOIN cluster_cells c USING (grid_row, grid_col)
LEFT JOIN score_hotspots h ON h.cluster_id = c.cluster_id
WHERE delivery_no IS NOT NULL
GROUP BY ALL
