-- The hotspots of each scope with their impact score and rank.
-- uses: scoped_centrality
WITH measured AS (
    SELECT *, point_count AS n, betweenness_centrality AS b, distinct_days AS d,
           2e0 * (point_count / greatest(distinct_days, 1))
               / (3.5e0 * if(point_count >= median(point_count) OVER (PARTITION BY scope), 2, 1))
               * (1 + no_junction_share) AS c
    FROM scoped_centrality
), scaled AS (
    SELECT * EXCLUDE (n, b, d, c), c AS capacity_loss_proxy,
           if(max(n) OVER w - min(n) OVER w <= 1e-8 + 1e-5 * abs(min(n) OVER w), 0e0,
              (n - min(n) OVER w) / (max(n) OVER w - min(n) OVER w)) AS density_norm,
           if(max(c) OVER w - min(c) OVER w <= 1e-8 + 1e-5 * abs(min(c) OVER w), 0e0,
              (c - min(c) OVER w) / (max(c) OVER w - min(c) OVER w)) AS capacity_loss_norm,
           if(max(b) OVER w - min(b) OVER w <= 1e-8 + 1e-5 * abs(min(b) OVER w), 0e0,
              (b - min(b) OVER w) / (max(b) OVER w - min(b) OVER w)) AS centrality_norm,
           if(max(d) OVER w - min(d) OVER w <= 1e-8 + 1e-5 * abs(min(d) OVER w), 0e0,
              (d - min(d) OVER w) / (max(d) OVER w - min(d) OVER w)) AS recurrence_norm
    FROM measured
    WINDOW w AS (PARTITION BY scope)
)
SELECT *,
       0.25e0 * density_norm + 0.2e0 * capacity_loss_norm + 0.35e0 * centrality_norm
           + 0.2e0 * recurrence_norm AS impact_score,
       row_number() OVER (
           PARTITION BY scope ORDER BY round(impact_score, 9) DESC, point_count DESC, cluster_id
       ) AS rank
FROM scaled
