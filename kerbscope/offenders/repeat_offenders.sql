-- The tickets, sightings and types of each plate.
-- uses: vehicle_records
SELECT vehicle_number,
       count(DISTINCT id) AS violation_records,
       min(created_datetime) AS first_seen,
       max(created_datetime) AS last_seen,
       coalesce(array_to_string(list_sort(list_distinct(list(vehicle_type)))[:3], ', '), '')
           AS vehicle_types,
       count(DISTINCT id) >= 5 AS is_chronic_5_plus
FROM vehicle_records
GROUP BY vehicle_number
