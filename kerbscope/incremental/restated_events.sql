-- Every event held before or after the corrections, and what became of it.
-- uses: clean_events, upsert_record_versions, field_labels, text_instants
WITH revised AS (
    SELECT u.* FROM record_updates u
    JOIN upsert_record_versions v ON v.delivery_no = u.delivery_no AND row_order = update_order
), corrected AS (
    SELECT DISTINCT id, label AS violation, latitude, longitude, vehicle_number, validation_status,
           junction_name, instant AS created_datetime
    FROM revised r
    JOIN field_labels USING (violation_type)
    LEFT JOIN text_instants ON text = r.created_datetime
    WHERE is_parking AND latitude BETWEEN 12.7e0 AND 13.2e0 AND longitude BETWEEN 77.3e0 AND 77.8e0
      -- Parquet statistics leave NaN out, so DuckDB may skip any numeric test that only NaN fails.
      AND concat(latitude, longitude) NOT LIKE '%nan%'
), changes AS (
    SELECT c.*, if(e.id IS NULL, 'added', 'replaced') AS change
    FROM corrected c LEFT JOIN clean_events e USING (id, violation)
    UNION ALL BY NAME
    SELECT *, if(id IN (SELECT id FROM revised), 'withdrawn', 'kept') AS change
    FROM clean_events ANTI JOIN corrected USING (id, violation)
)
SELECT id, violation, change, date_trunc('month', created_datetime)::DATE AS month, latitude,
       longitude, vehicle_number, validation_status, created_datetime, junction_name
FROM changes
