-- The cells of each scope with their DBSCAN cluster.
-- uses: scoped_cells, scoped_cell_distances
WITH RECURSIVE pairs AS (
    FROM scoped_cell_distances WHERE km <= if(scope = 'kerb', 25e-3, 12e-2)
), degrees AS (
    SELECT scope, src AS cell, count(*) AS neighbour_count, count(*) >= 3 AS is_core
    FROM pairs GROUP BY ALL
), reach(scope, cell, origin) AS (
    SELECT scope, cell, cell FROM degrees WHERE is_core
    UNION
    SELECT d.scope, dst, origin
    FROM reach JOIN pairs ON src = reach.cell JOIN degrees d ON d.cell = dst
    WHERE is_core AND origin < dst
), cores AS (
    SELECT cell, dense_rank() OVER (PARTITION BY scope ORDER BY min(origin)) - 1 AS cluster_id
    FROM reach GROUP BY scope, cell
), labelled AS (
    SELECT src AS cell, min(cluster_id) AS label FROM pairs JOIN cores ON cell = dst GROUP BY src
)
SELECT c.*, neighbour_count, is_core, coalesce(label, -1) AS cluster_id
FROM scoped_cells c JOIN degrees USING (cell) LEFT JOIN labelled USING (cell)
