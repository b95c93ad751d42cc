-- Each file's header against the expected one, and its missing coordinates.
-- uses: export_rows, export_records
WITH shapes AS (
    SELECT file_name, any_value(header) AS header,
           count(*) FILTER (len(fields) > len(header)) AS overlong
    FROM export_rows GROUP BY file_name
), counts AS (
    SELECT file_name, count(*) AS n, count(latitude) AS lats, count(longitude) AS lons
    FROM export_records GROUP BY file_name
), files AS (
    SELECT *, coalesce(header, []) AS observed,
           ['id', 'latitude', 'longitude', 'location', 'vehicle_number', 'vehicle_type',
            'description', 'violation_type', 'offence_code', 'created_datetime',
            'closed_datetime', 'modified_datetime', 'device_id', 'created_by_id',
            'center_code', 'police_station', 'data_sent_to_scita', 'junction_name',
            'action_taken_timestamp', 'data_sent_to_scita_timestamp',
            'updated_vehicle_number', 'updated_vehicle_type', 'validation_status',
            'validation_timestamp'] AS expected
    FROM export_files LEFT JOIN shapes USING (file_name) LEFT JOIN counts USING (file_name)
)
SELECT file_name,
       file_name GLOB '*police*violation*anonymized*.csv' AS name_matches,
       len(observed)::INTEGER AS observed_column_count,
       observed = expected AS columns_match_expected,
       [name FOR name IN expected IF NOT list_contains(observed, name)] AS missing_columns,
       [name FOR name IN observed IF NOT list_contains(expected, name)] AS extra_columns,
       coalesce(n, 0) AS row_count,
       coalesce(overlong, 0) AS overlong_records,
       100e0 * (n - lats) / n AS latitude_null_pct,
       100e0 * (n - lons) / n AS longitude_null_pct
FROM files
