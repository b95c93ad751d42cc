-- The events of the first load and all deliveries, cleaned in one go.
-- uses: delivered_records, field_labels, text_instants
SELECT r.* REPLACE (instant AS created_datetime), label AS violation,
       round_even(latitude / 15e-4, 0)::BIGINT AS grid_row,
       round_even(longitude / 15e-4, 0)::BIGINT AS grid_col,
       hour(instant)::INTEGER AS hour
FROM delivered_records r
JOIN field_labels USING (violation_type)
LEFT JOIN text_instants ON text = r.created_datetime
WHERE is_parking AND latitude BETWEEN 12.7e0 AND 13.2e0 AND longitude BETWEEN 77.3e0 AND 77.8e0
  -- Parquet statistics leave NaN out, so DuckDB may skip any numeric test that only NaN fails.
  AND concat(latitude, longitude) NOT LIKE '%nan%'
QUALIFY row_number() OVER (PARTITION BY id, label ORDER BY arrival) = 1
