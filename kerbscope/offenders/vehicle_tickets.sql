-- The parking tickets of each plate.
-- uses: vehicle_records
SELECT vehicle_number, id, source_order, created_datetime, vehicle_type, latitude, longitude,
       police_station
FROM vehicle_records
