-- The hotspots of each scope with their betweenness.
-- uses: scoped_hotspots, scoped_path_steps
SELECT h.*,
       coalesce(transit, 0) / greatest((count(*) OVER w - 1) * (count(*) OVER w - 2), 1)
           AS betweenness_centrality
FROM scoped_hotspots h
LEFT JOIN (
    SELECT scope, tail AS cluster_id, sum(transit) AS transit FROM scoped_path_steps GROUP BY ALL
) USING (scope, cluster_id)
WINDOW w AS (PARTITION BY scope)
