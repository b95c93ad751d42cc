-- The records that supply no event, and why.
-- uses: field_labels, clean_events
SELECT source_order, id, violation_type,
       CASE WHEN has_parking IS NULL THEN 'no_label'
            WHEN NOT has_parking THEN 'no_parking_label'
            WHEN isnan(latitude) IS NOT FALSE OR isnan(longitude) IS NOT FALSE THEN 'no_position'
            WHEN latitude NOT BETWEEN 12.7e0 AND 13.2e0 OR longitude NOT BETWEEN 77.3e0 AND 77.8e0
            THEN 'outside_box'
            ELSE 'repeat' END AS reason
FROM violation_records
LEFT JOIN (
    SELECT violation_type, bool_or(is_parking) AS has_parking FROM field_labels GROUP BY ALL
) USING (violation_type)
WHERE source_order NOT IN (SELECT source_order FROM clean_events)
