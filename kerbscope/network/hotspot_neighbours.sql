-- The four nearest others of each hotspot of the city.
-- uses: scoped_neighbours
SELECT src, dst, distance_km, nn_rank FROM scoped_neighbours WHERE scope = 'city'
