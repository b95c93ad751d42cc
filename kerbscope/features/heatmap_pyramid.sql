-- Heat map tiles at six zoom levels.
-- uses: placed_events
WITH tiled AS (
    SELECT e.*, z::INTEGER AS level,
           floor(grid_row / pow(2, z))::BIGINT AS tile_row,
           floor(grid_col / pow(2, z))::BIGINT AS tile_col
    FROM placed_events e, range(6) levels(z)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY level, tile_row, tile_col, violation) AS of_label
    FROM tiled
)
SELECT level, tile_row, tile_col,
       count(*) AS violation_count,
       count(DISTINCT vehicle_number) AS unique_vehicles,
       favg(latitude) AS latitude,
       favg(longitude) AS longitude,
       first(violation ORDER BY of_label DESC, violation) AS dominant_violation
FROM counted
GROUP BY ALL
