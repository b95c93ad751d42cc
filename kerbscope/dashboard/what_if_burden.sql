-- What each scenario removes.
-- uses: scenario_hotspots
SELECT scenario_id,
       count(*) FILTER (is_removed) AS removed_hotspots,
       sum(if(is_removed, impact_score, 0)) AS removed_score,
       sum(if(is_removed, point_count, 0))::BIGINT AS removed_events
FROM scenario_hotspots
GROUP BY scenario_id
