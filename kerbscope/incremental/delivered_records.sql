-- The first load and all deliveries, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY delivery_no NULLS FIRST, row_order) AS arrival
FROM (
    SELECT * RENAME (source_order AS row_order) FROM violation_records
    UNION ALL BY NAME
    SELECT * RENAME (update_order AS row_order) FROM record_updates
)
