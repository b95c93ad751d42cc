-- One event per ticket and parking label inside the city box, from its first copy there.
-- uses: field_labels, text_instants
SELECT r.* REPLACE (created.instant AS created_datetime, validated.instant AS validation_timestamp),
       label AS violation
FROM violation_records r
JOIN field_labels USING (violation_type)
LEFT JOIN text_instants created ON created.text = r.created_datetime
LEFT JOIN text_instants validated ON validated.text = r.validation_timestamp
WHERE is_parking AND latitude BETWEEN 12.7e0 AND 13.2e0 AND longitude BETWEEN 77.3e0 AND 77.8e0
  -- Parquet statistics leave NaN out, so DuckDB may skip any numeric test that only NaN fails.
  AND concat(latitude, longitude) NOT LIKE '%nan%'
QUALIFY row_number() OVER (PARTITION BY id, label ORDER BY source_order) = 1
