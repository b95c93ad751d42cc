-- For each arc, the shortest paths that use it, and those that do not start on it.
-- uses: scoped_paths
WITH RECURSIVE walk(scope, origin, node, previous, paths) AS (
    SELECT scope, origin, node, previous, 1::BIGINT FROM scoped_paths WHERE previous IS NOT NULL
    UNION ALL
    SELECT p.scope, p.origin, p.node, p.previous, sum(paths)::BIGINT
    FROM walk w
    JOIN scoped_paths p ON p.scope = w.scope AND p.origin = w.origin AND p.node = w.previous
    WHERE p.previous IS NOT NULL
    GROUP BY p.scope, p.origin, p.node, p.previous
)
SELECT scope, previous AS tail, node AS head, sum(paths) AS flow,
       sum(if(previous = origin, 0, paths)) AS transit
FROM walk
GROUP BY ALL
