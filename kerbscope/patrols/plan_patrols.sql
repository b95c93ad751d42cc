-- The routes of the three units.
-- uses: patrol_stops
SELECT route_id,
       count(cluster_id) AS hotspot_count,
       coalesce(sum(impact_score), 0) AS coverage_score,
       coalesce(sum(leg_km), 0) AS distance_km,
       coalesce(string_agg(cluster_id, ' -> ' ORDER BY stop_order), '') AS hotspot_sequence
FROM unnest([1, 2, 3]) units(route_id) LEFT JOIN patrol_stops USING (route_id)
GROUP BY route_id
