-- The figures of each grid cell.
-- uses: placed_events
WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY grid_row, grid_col, violation) AS of_label,
           count(hour) OVER (PARTITION BY grid_row, grid_col, hour) AS of_hour
    FROM placed_events
)
SELECT grid_row, grid_col, grid_row * 15e-4 AS grid_lat, grid_col * 15e-4 AS grid_lon,
       favg(latitude) AS latitude,
       favg(longitude) AS longitude,
       count(*) AS violation_count,
       count(DISTINCT id) AS unique_records,
       count(DISTINCT created_datetime::DATE) AS distinct_days,
       count(DISTINCT vehicle_number) AS unique_vehicles,
       count(DISTINCT police_station) AS police_station_count,
       count(*) FILTER (junction_name = 'No Junction') / count(*) AS no_junction_share,
       count(*) FILTER (hour BETWEEN 9 AND 17) AS daytime_count,
       count(*) FILTER (hour BETWEEN 0 AND 7) AS overnight_count,
       count(*) FILTER (hour BETWEEN 19 AND 23) AS evening_count,
       first(violation ORDER BY of_label DESC, violation) AS dominant_violation,
       first(hour ORDER BY of_hour DESC, hour) AS peak_hour
FROM counted
GROUP BY grid_row, grid_col
