-- The label and time fields of all three kinds of input.
-- uses: export_records
SELECT violation_type, created_datetime, modified_datetime, validation_timestamp
FROM (
    FROM violation_records
    UNION ALL BY NAME FROM record_updates
    UNION ALL BY NAME FROM export_records
)
