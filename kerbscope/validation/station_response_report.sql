-- Follow-up rates and validation lag by station and month, with totals.
-- uses: record_lags
SELECT CASE grouping(police_station, month)
           WHEN 0 THEN 'station_month' WHEN 1 THEN 'station' ELSE 'city' END AS level,
       police_station,
       month,
       count(*) AS record_rows,
       100e0 * count(closed_datetime) / count(*) AS closed_pct,
       100e0 * count(action_taken_timestamp) / count(*) AS action_taken_pct,
       100e0 * count(validation_timestamp) / count(*) AS validated_pct,
       count(lag_hours) AS lag_count,
       median(lag_hours) AS validation_lag_median_hours,
       avg(lag_hours) AS validation_lag_mean_hours
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM record_lags)
GROUP BY ROLLUP (police_station, month)
