-- The vehicle table after all deliveries, counted from scratch.
-- uses: delivered_events
WITH tickets AS (
    FROM delivered_events
    WHERE vehicle_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_number, id ORDER BY arrival) = 1
), numbered AS (
    SELECT *, count(id) OVER (PARTITION BY vehicle_number ORDER BY arrival) AS so_far FROM tickets
)
SELECT vehicle_number,
       count(id) AS violation_records,
       min(created_datetime) AS first_seen,
       max(created_datetime) AS last_seen,
       coalesce(array_to_string(list_sort(list_distinct(list(vehicle_type)))[:3], ', '), '')
           AS vehicle_types,
       count(id) >= 5 AS is_chronic_5_plus,
       max(so_far) FILTER (delivery_no IS NULL) AS previous_records,
       max(delivery_no) FILTER (so_far = 5 AND id IS NOT NULL) AS chronic_since_delivery
FROM numbered
GROUP BY vehicle_number
