-- Each hotspot's distinct counts from its events and from its cells.
-- uses: hotspot_events, detect_hotspots
SELECT cluster_id,
       count(DISTINCT id) AS exact_records,
       count(DISTINCT vehicle_number) AS exact_vehicles,
       count(DISTINCT event_date) AS exact_days,
       first(violation ORDER BY of_label DESC, violation) AS dominant_violation,
       unique_records, unique_vehicles, distinct_days
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, violation) AS of_label FROM hotspot_events)
JOIN detect_hotspots USING (cluster_id)
GROUP BY ALL
