-- Each station's events in the 168 hours of the week at UTC+5:30.
-- uses: clean_events
WITH local AS (
    SELECT police_station, created_datetime + INTERVAL 330 MINUTE AS clock
    FROM clean_events WHERE created_datetime IS NOT NULL
), slots AS (
    SELECT police_station, total, d::INTEGER AS weekday, h::INTEGER AS local_hour
    FROM (SELECT police_station, count(*) AS total FROM local GROUP BY ALL),
         range(1, 8) days(d), range(24) hours(h)
)
SELECT s.police_station, weekday, local_hour,
       count(clock) AS violation_events,
       count(DISTINCT clock::DATE) AS active_days,
       100e0 * count(clock) / any_value(total) AS station_share_pct
FROM slots s
LEFT JOIN local l ON l.police_station IS NOT DISTINCT FROM s.police_station
                 AND isodow(clock) = weekday AND hour(clock) = local_hour
GROUP BY ALL
