-- The faults in each device's records.
-- uses: field_labels, text_instants
WITH checked AS (
    SELECT device_id,
           NOT EXISTS (FROM field_labels f WHERE f.violation_type = r.violation_type) AS no_label,
           isnan(latitude) IS NOT FALSE OR isnan(longitude) IS NOT FALSE AS no_position,
           NOT no_position AND (latitude NOT BETWEEN 12.7e0 AND 13.2e0
                                OR longitude NOT BETWEEN 77.3e0 AND 77.8e0) AS outside_box,
           instant IS NULL AS no_time,
           vehicle_number IS NULL AS no_plate
    FROM violation_records r LEFT JOIN text_instants ON text = created_datetime
)
SELECT device_id,
       count(*) AS record_rows,
       count(*) FILTER (no_label) AS no_label_rows,
       count(*) FILTER (no_position) AS no_position_rows,
       count(*) FILTER (outside_box) AS outside_box_rows,
       count(*) FILTER (no_time) AS no_time_rows,
       count(*) FILTER (no_plate) AS no_plate_rows,
       100e0 * count(*) FILTER (no_label OR no_position OR outside_box OR no_time OR no_plate)
           / count(*) AS faulty_pct
FROM checked
GROUP BY device_id
