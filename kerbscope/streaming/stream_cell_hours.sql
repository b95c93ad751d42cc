-- Events and vehicles per cell and clock hour.
-- uses: placed_events
SELECT grid_row, grid_col, date_trunc('hour', created_datetime) AS hour_start,
       count(*) AS violation_events, count(DISTINCT vehicle_number) AS unique_vehicles
FROM placed_events
WHERE created_datetime IS NOT NULL
GROUP BY ALL
