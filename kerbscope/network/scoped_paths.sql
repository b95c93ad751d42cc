-- The last step of the shortest path between every two hotspots of a scope.
-- Valid only where no two paths are equally short.
-- uses: scoped_hotspots, scoped_neighbours
WITH RECURSIVE arcs AS (
    SELECT scope, tail, head, min(distance_km) AS step_km
    FROM (SELECT *, unnest([src, dst]) AS tail, unnest([dst, src]) AS head FROM scoped_neighbours)
    GROUP BY ALL
), best(scope, origin, node, km, hops, previous) USING KEY (scope, origin, node) AS (
    SELECT scope, cluster_id, cluster_id, 0e0, 0, NULL::BIGINT FROM scoped_hotspots
    UNION ALL
    SELECT b.scope, b.origin, head, min(b.km + step_km),
           arg_min(b.hops + 1, b.km + step_km), arg_min(tail, b.km + step_km)
    FROM best b
    JOIN arcs a ON a.scope = b.scope AND tail = b.node
    LEFT JOIN recurring.best known
           ON known.scope = b.scope AND known.origin = b.origin AND known.node = head
    WHERE known.km IS NULL OR b.km + step_km < known.km
    GROUP BY b.scope, b.origin, head
)
FROM best
