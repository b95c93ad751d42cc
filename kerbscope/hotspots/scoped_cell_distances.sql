-- The distances between the cells of a scope that lie up to three grid steps apart.
-- uses: scoped_cells
SELECT a.scope, a.cell AS src, b.cell AS dst,
       2 * 6371.0088e0 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
FROM (
    SELECT *, grid_row + north AS near_row, grid_col + east AS near_col
    FROM scoped_cells, range(-3, 4) n(north), range(-3, 4) e(east)
) a
JOIN scoped_cells b ON b.scope = a.scope AND b.grid_row = near_row AND b.grid_col = near_col
