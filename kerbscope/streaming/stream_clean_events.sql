-- The events once all records have arrived.
-- uses: clean_events
SELECT source_order, violation, id, latitude, longitude, vehicle_number, police_station,
       created_datetime, validation_timestamp
FROM clean_events
