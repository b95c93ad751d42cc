-- The undirected edges between neighbours.
-- uses: hotspot_neighbours
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(distance_km) AS distance_km
FROM hotspot_neighbours
GROUP BY ALL
