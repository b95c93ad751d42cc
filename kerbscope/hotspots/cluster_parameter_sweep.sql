-- The city's clustering for twelve combinations of radius and least neighbour count.
-- uses: scoped_cells, scoped_cell_distances
WITH RECURSIVE pairs AS (
    SELECT eps_m, min_samples, src, dst,
           count(*) OVER (PARTITION BY eps_m, min_samples, dst) >= min_samples AS dst_is_core
    FROM scoped_cell_distances,
         unnest([80, 120, 160, 200]) e(eps_m), unnest([3, 4, 5]) m(min_samples)
    WHERE scope = 'city' AND km <= eps_m / 1000
), reach(eps_m, min_samples, src, origin) AS (
    SELECT eps_m, min_samples, dst, dst FROM pairs WHERE dst_is_core
    UNION
    SELECT eps_m, min_samples, dst, origin
    FROM reach JOIN pairs USING (eps_m, min_samples, src)
    WHERE dst_is_core AND origin < dst
), labelled AS (
    SELECT eps_m, min_samples, dst AS cell, dst_is_core, min(origin) AS origin
    FROM pairs LEFT JOIN reach USING (eps_m, min_samples, src)
    GROUP BY ALL
), sized AS (
    SELECT *, count(origin) OVER (PARTITION BY eps_m, min_samples, origin) AS cluster_size
    FROM labelled JOIN scoped_cells USING (cell)
)
SELECT eps_m, min_samples,
       count(DISTINCT origin) AS hotspot_count,
       count(*) FILTER (dst_is_core) AS core_cells,
       count(origin) AS clustered_cells,
       count(*) - count(origin) AS noise_cells,
       max(cluster_size) AS largest_hotspot_cells,
       sum(if(origin IS NULL, 0, violation_count))::BIGINT AS clustered_events
FROM sized
GROUP BY ALL
