-- Groups of plates joined by corrections.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([vehicle_number, updated_vehicle_number]) AS a,
                    unnest([updated_vehicle_number, vehicle_number]) AS b
    FROM violation_records WHERE vehicle_number <> updated_vehicle_number
), reach(plate, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = plate WHERE origin < b
), members AS (
    SELECT plate, min(origin) AS group_plate FROM reach GROUP BY plate
), totals AS (
    SELECT group_plate, count(DISTINCT plate) AS group_size, count(DISTINCT id) AS group_records
    FROM members LEFT JOIN violation_records ON vehicle_number = plate
    GROUP BY group_plate
)
SELECT plate, totals.*, group_records >= 5 AS is_chronic_5_plus
FROM members JOIN totals USING (group_plate)
