-- The pairs of cells within the clustering radius.
-- uses: scoped_cells, scoped_cell_distances
SELECT a.grid_row AS src_row, a.grid_col AS src_col, b.grid_row AS dst_row, b.grid_col AS dst_col,
       km AS distance_km
FROM scoped_cell_distances d JOIN scoped_cells a ON a.cell = src JOIN scoped_cells b ON b.cell = dst
WHERE d.scope = 'city' AND km <= 12e-2
