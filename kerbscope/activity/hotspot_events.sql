-- The events with the cluster of their cell.
-- uses: placed_events, cluster_cells
SELECT e.*, cluster_id FROM placed_events e JOIN cluster_cells USING (grid_row, grid_col)
