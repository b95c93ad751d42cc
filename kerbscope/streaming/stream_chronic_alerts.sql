-- The fifth record to arrive for each plate.
-- uses: vehicle_records
SELECT vehicle_number, id AS alert_id, source_order AS alert_source_order,
       created_datetime AS alert_created_at, first(source_order) OVER w AS first_source_order
FROM vehicle_records
WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_number ORDER BY source_order)
QUALIFY row_number() OVER w = 5
