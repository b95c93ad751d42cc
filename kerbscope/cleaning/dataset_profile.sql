-- Counts before and after cleaning.
-- uses: field_labels, clean_events
SELECT raw.*, cleaned.*, dropped.*
FROM (
    SELECT count(*) AS raw_records,
           100e0 * count(*) FILTER (isnan(latitude) IS NOT FALSE) / count(*) AS latitude_null_pct,
           100e0 * count(*) FILTER (isnan(longitude) IS NOT FALSE) / count(*) AS longitude_null_pct
    FROM violation_records
) raw, (
    SELECT count(*) AS parking_violation_events,
           count(DISTINCT id) AS parking_unique_records,
           count(DISTINCT (round_even(latitude * 1e6, 0), round_even(longitude * 1e6, 0)))
               AS unique_locations_6dp,
           min(created_datetime) AS start_datetime,
           max(created_datetime) AS end_datetime
    FROM clean_events
) cleaned, (
    SELECT count(*) AS outlier_events_dropped
    FROM violation_records JOIN field_labels USING (violation_type)
    WHERE is_parking
      AND (latitude BETWEEN 12.7e0 AND 13.2e0 AND longitude BETWEEN 77.3e0 AND 77.8e0
           AND concat(latitude, longitude) NOT LIKE '%nan%') IS NOT TRUE
) dropped
