-- The records of all export files that are no longer than their header, by column name.
-- uses: export_rows
WITH usable AS (
    SELECT *,
           [if(f IN ('', 'NULL', 'null', 'None', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A',
                     '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                     '-1.#QNAN'), NULL, f) FOR f IN fields] AS known
    FROM export_rows
    WHERE record_no > 0 AND len(fields) <= len(header)
)
SELECT file_name,
       record_no,
       known[list_position(header, 'id')] AS id,
       try_cast(regexp_extract(known[list_position(header, 'latitude')], '^[-+.\deE\s]+$')
                AS DOUBLE) AS latitude,
       try_cast(regexp_extract(known[list_position(header, 'longitude')], '^[-+.\deE\s]+$')
                AS DOUBLE) AS longitude,
       known[list_position(header, 'location')] AS location,
       known[list_position(header, 'vehicle_number')] AS vehicle_number,
       known[list_position(header, 'vehicle_type')] AS vehicle_type,
       known[list_position(header, 'description')] AS description,
       known[list_position(header, 'violation_type')] AS violation_type,
       known[list_position(header, 'offence_code')] AS offence_code,
       known[list_position(header, 'created_datetime')] AS created_datetime,
       known[list_position(header, 'closed_datetime')] AS closed_datetime,
       known[list_position(header, 'modified_datetime')] AS modified_datetime,
       known[list_position(header, 'device_id')] AS device_id,
       known[list_position(header, 'created_by_id')] AS created_by_id,
       known[list_position(header, 'center_code')] AS center_code,
       known[list_position(header, 'police_station')] AS police_station,
       known[list_position(header, 'data_sent_to_scita')] AS data_sent_to_scita,
       known[list_position(header, 'junction_name')] AS junction_name,
       known[list_position(header, 'action_taken_timestamp')] AS action_taken_timestamp,
       known[list_position(header, 'data_sent_to_scita_timestamp')] AS data_sent_to_scita_timestamp,
       known[list_position(header, 'updated_vehicle_number')] AS updated_vehicle_number,
       known[list_position(header, 'updated_vehicle_type')] AS updated_vehicle_type,
       known[list_position(header, 'validation_status')] AS validation_status,
       known[list_position(header, 'validation_timestamp')] AS validation_timestamp
FROM usable
