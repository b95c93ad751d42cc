-- Each month's events in the top hotspots of the month before.
-- uses: scoped_clusters, monthly_hotspot_ranking
WITH cells AS (
    SELECT try_cast(scope[7:] AS DATE) AS month, * FROM scoped_clusters WHERE scope LIKE 'month %'
), hotspots AS (
    SELECT month, cluster_id, rank,
           row_number() OVER (PARTITION BY month ORDER BY point_count DESC, cluster_id) AS by_size
    FROM monthly_hotspot_ranking
), patrolled AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, grid_row, grid_col, rank, by_size
    FROM cells JOIN hotspots USING (month, cluster_id)
)
SELECT month,
       sum(violation_count)::BIGINT AS violation_events,
       sum(if(rank <= 30, violation_count, 0))::BIGINT AS caught_by_score,
       sum(if(by_size <= 30, violation_count, 0))::BIGINT AS caught_by_density,
       100e0 * caught_by_score / violation_events AS score_share_pct,
       100e0 * caught_by_density / violation_events AS density_share_pct
FROM cells LEFT JOIN patrolled USING (month, grid_row, grid_col)
WHERE month IN (SELECT month FROM patrolled)
GROUP BY month
