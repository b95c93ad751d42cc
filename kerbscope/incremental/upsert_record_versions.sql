-- The newest version of every record.
-- uses: delivered_records, text_instants
SELECT id, delivery_no, row_order, instant AS modified_datetime, vehicle_number, violation_type,
       validation_status, validation_timestamp, closed_datetime
FROM delivered_records r LEFT JOIN text_instants ON text = r.modified_datetime
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant DESC NULLS LAST, arrival) = 1
