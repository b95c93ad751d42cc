-- Tickets per plate after corrections and without void tickets.
-- uses: clean_events, repeat_offenders
WITH standing AS (
    SELECT id, vehicle_number, coalesce(updated_vehicle_number, vehicle_number) AS plate
    FROM clean_events
    WHERE coalesce(validation_status, '') NOT IN ('rejected', 'duplicate') AND plate IS NOT NULL
)
SELECT plate,
       count(DISTINCT id) AS violation_records,
       count(DISTINCT id) FILTER (s.vehicle_number IS DISTINCT FROM plate) AS corrected_records,
       count(DISTINCT id) >= 5 AS is_chronic_5_plus,
       coalesce(any_value(o.violation_records), 0) AS unreviewed_records
FROM standing s LEFT JOIN repeat_offenders o ON o.vehicle_number = plate
GROUP BY plate
