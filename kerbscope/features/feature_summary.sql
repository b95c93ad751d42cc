-- Cells, vehicles and day-part shares.
-- uses: placed_events, repeat_offenders
SELECT (SELECT count(DISTINCT (grid_row, grid_col)) FROM placed_events) AS location_feature_rows, *
FROM (
    SELECT count(*) AS repeat_offender_rows,
           count(*) FILTER (violation_records >= 5) AS chronic_offenders_5_plus,
           max(violation_records) AS max_vehicle_records
    FROM repeat_offenders
), (
    SELECT 100e0 * count(*) FILTER (hour BETWEEN 9 AND 17) / count(*) AS daytime_share_pct,
           100e0 * count(*) FILTER (hour BETWEEN 0 AND 7) / count(*) AS overnight_share_pct,
           100e0 * count(*) FILTER (hour BETWEEN 19 AND 23) / count(*) AS evening_share_pct
    FROM placed_events
)
