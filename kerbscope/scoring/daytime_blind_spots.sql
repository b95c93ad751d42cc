-- The hotspots with a daytime share below the city's.
-- uses: score_hotspots, placed_events
SELECT cluster_id, row_number() OVER (ORDER BY rank) AS priority, rank, impact_score, point_count,
       daytime_count,
       100e0 * daytime_count / point_count AS daytime_share_pct,
       100e0 * by_day / total AS city_daytime_share_pct,
       point_count * by_day / total - daytime_count AS daytime_shortfall
FROM score_hotspots,
     (SELECT count(*) FILTER (hour BETWEEN 9 AND 17) AS by_day, count(*) AS total
      FROM placed_events)
WHERE daytime_count * total < by_day * point_count
