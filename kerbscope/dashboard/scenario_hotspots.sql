-- Every hotspot in every scenario, with its place among the removed or the remaining ones.
-- uses: score_hotspots
SELECT scenario_id, h.*,
       rank <= 50 AND coalesce(list_contains(picked, rank), false) AS is_removed,
       (row_number() OVER (PARTITION BY scenario_id, is_removed ORDER BY rank))::INTEGER AS place
FROM (SELECT scenario_id, list(list_position) AS picked FROM what_if_picks GROUP BY ALL),
     score_hotspots h
