-- The islands of the network.
-- uses: scoped_paths, hotspot_graph, detect_hotspots
SELECT cluster_id, component_id,
       count(*) OVER island AS component_hotspots,
       (sum(point_count) OVER island)::BIGINT AS component_events,
       (SELECT count(*) FROM hotspot_graph WHERE cluster_id IN (src, dst)) AS degree
FROM detect_hotspots
JOIN (
    SELECT node AS cluster_id, min(origin) AS component_id
    FROM scoped_paths WHERE scope = 'city' GROUP BY node
) USING (cluster_id)
WINDOW island AS (PARTITION BY component_id)
