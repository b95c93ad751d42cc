-- Each hotspot's silhouette, by comparing all clustered cells.
-- uses: cluster_cells
WITH cells AS (
    FROM cluster_cells WHERE cluster_id >= 0
), means AS (
    SELECT p.grid_row, p.grid_col, p.cluster_id, q.cluster_id AS other,
           avg(sqrt(pow(p.latitude - q.latitude, 2) + pow(p.longitude - q.longitude, 2)))
               FILTER (p.grid_row <> q.grid_row OR p.grid_col <> q.grid_col) AS mean
    FROM cells p, cells q
    GROUP BY ALL
), scores AS (
    SELECT cluster_id,
           min(mean) FILTER (other = cluster_id) AS a,
           min(mean) FILTER (other <> cluster_id) AS b,
           CASE WHEN b IS NULL OR (SELECT count(*) FROM cells) <= 10 THEN NULL
                WHEN a IS NULL THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM means
    GROUP BY grid_row, grid_col, cluster_id
)
SELECT cluster_id, count(*) AS grid_cell_count, avg(score) AS mean_silhouette,
       min(score) AS min_silhouette
FROM scores
GROUP BY cluster_id
