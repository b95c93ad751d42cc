-- The impact covered by score and by density for every number of hotspots.
-- uses: score_hotspots
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY point_count DESC, cluster_id) AS density_rank
    FROM score_hotspots
)
SELECT top_k,
       sum(impact_score) FILTER (rank <= top_k) AS optimized_coverage_score,
       sum(impact_score) FILTER (density_rank <= top_k) AS density_coverage_score,
       optimized_coverage_score / nullif(density_coverage_score, 0) AS coverage_ratio,
       count(*) FILTER (rank <= top_k AND density_rank <= top_k) AS shared_hotspots,
       (sum(point_count) FILTER (rank <= top_k))::BIGINT AS optimized_events
FROM placed, (SELECT rank AS top_k FROM score_hotspots)
GROUP BY top_k
