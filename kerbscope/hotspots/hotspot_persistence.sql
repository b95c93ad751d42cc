-- Each month's hotspots with their predecessor and the length of their chain.
-- uses: scoped_clusters
WITH RECURSIVE cells AS (
    SELECT try_cast(scope[7:] AS DATE) AS month, * FROM scoped_clusters
    WHERE scope LIKE 'month %' AND cluster_id >= 0
), hotspots AS (
    SELECT month, cluster_id, sum(violation_count)::BIGINT AS point_count FROM cells GROUP BY ALL
), links AS (
    SELECT b.month, b.cluster_id, a.month AS previous_month, a.cluster_id AS previous_cluster_id,
           count(*) AS shared
    FROM cells a JOIN cells b USING (grid_row, grid_col)
    WHERE b.month = a.month + INTERVAL 1 MONTH
    GROUP BY b.month, b.cluster_id, a.month, a.cluster_id
    QUALIFY row_number() OVER (
        PARTITION BY b.month, b.cluster_id ORDER BY count(*) DESC, a.cluster_id) = 1
), chains(month, cluster_id, length) AS (
    SELECT month, cluster_id, 1 FROM hotspots ANTI JOIN links USING (month, cluster_id)
    UNION ALL
    SELECT l.month, l.cluster_id, length + 1
    FROM chains c JOIN links l ON previous_month = c.month AND previous_cluster_id = c.cluster_id
)
SELECT h.*, previous_cluster_id, p.point_count AS previous_point_count,
       coalesce(shared, 0) AS shared_cells, length AS months_running
FROM hotspots h
JOIN chains USING (month, cluster_id)
LEFT JOIN links USING (month, cluster_id)
LEFT JOIN hotspots p ON p.month = previous_month AND p.cluster_id = previous_cluster_id
