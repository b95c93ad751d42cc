-- The events table after all deliveries.
-- uses: delivered_events
SELECT id, violation, delivery_no, row_order, latitude, longitude, vehicle_number, police_station,
       created_datetime
FROM delivered_events
