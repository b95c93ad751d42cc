-- Every label with its frequency.
-- uses: field_labels
SELECT label, count(*) AS mentions, count(DISTINCT source_order) AS record_rows,
       coalesce(is_parking, false) AS is_parking
FROM violation_records LEFT JOIN field_labels USING (violation_type)
GROUP BY ALL
