-- Follow-up rates and validation lag of all records.
-- uses: record_lags
SELECT 100e0 * count(closed_datetime) / count(*) AS closed_pct,
       100e0 * count(action_taken_timestamp) / count(*) AS action_taken_pct,
       100e0 * count(validation_timestamp) / count(*) AS validated_pct,
       100e0 * count(*) FILTER (junction_name = 'No Junction') / count(*) AS no_junction_pct,
       count(lag_hours) AS lag_count,
       median(lag_hours) AS validation_lag_median_hours,
       avg(lag_hours) AS validation_lag_mean_hours
FROM record_lags
