-- Every event with its time fields, cell, cluster and rank.
-- uses: hotspot_events, score_hotspots
SELECT source_order, violation, id, event_date, hour, dayname(event_date) AS day_of_week,
       (hour BETWEEN 9 AND 17) IS TRUE AS is_daytime,
       (hour BETWEEN 0 AND 7) IS TRUE AS is_overnight,
       (hour BETWEEN 19 AND 23) IS TRUE AS is_evening,
       grid_row, grid_col, cluster_id, rank
FROM hotspot_events LEFT JOIN score_hotspots USING (cluster_id)
