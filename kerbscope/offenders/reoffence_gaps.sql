-- The time and distance between consecutive tickets of a plate.
-- uses: vehicle_records
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_number ORDER BY created_datetime, source_order) AS offence_no
    FROM vehicle_records WHERE created_datetime IS NOT NULL
)
SELECT b.source_order, b.vehicle_number, b.offence_no, a.source_order AS previous_source_order,
       (epoch_us(b.created_datetime) - epoch_us(a.created_datetime)) / 3.6e9 AS gap_hours,
       2 * 6371e0 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km,
       a.grid_row = b.grid_row AND a.grid_col = b.grid_col AS same_cell
FROM numbered a
JOIN numbered b ON a.vehicle_number = b.vehicle_number AND a.offence_no + 1 = b.offence_no
