-- The parking events of the export files.
-- uses: read_csv_exports, field_labels, text_instants
SELECT file_name, record_no, label AS violation, id, latitude, longitude, vehicle_number,
       vehicle_type, police_station, junction_name,
       created.instant AS created_datetime, validated.instant AS validation_timestamp
FROM read_csv_exports r
JOIN field_labels USING (violation_type)
LEFT JOIN text_instants created ON created.text = r.created_datetime
LEFT JOIN text_instants validated ON validated.text = r.validation_timestamp
WHERE is_parking AND latitude BETWEEN 12.7e0 AND 13.2e0 AND longitude BETWEEN 77.3e0 AND 77.8e0
QUALIFY row_number() OVER (PARTITION BY id, label ORDER BY file_name, record_no) = 1
