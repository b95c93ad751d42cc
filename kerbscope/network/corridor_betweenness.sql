-- The betweenness of each edge.
-- uses: hotspot_graph, scoped_path_steps, detect_hotspots
SELECT src, dst, distance_km,
       coalesce(sum(flow), 0) / (SELECT count(*) * (count(*) - 1) FROM detect_hotspots)
           AS edge_betweenness
FROM hotspot_graph
LEFT JOIN scoped_path_steps
       ON scope = 'city' AND src = least(tail, head) AND dst = greatest(tail, head)
GROUP BY src, dst, distance_km
