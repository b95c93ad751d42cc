-- Duty time and the tickets written on duty, for each station and hour of the day.
-- uses: clean_events, text_instants
WITH duties AS (
    SELECT police_station, device_id, a.instant AS began, b.instant AS ended
    FROM device_duties
    JOIN text_instants a ON a.text = started_at
    JOIN text_instants b ON b.text = ended_at
    WHERE device_id IS NOT NULL AND b.instant > a.instant
), trimmed AS (
    SELECT police_station, ended, greatest(began, max(ended) OVER (
        PARTITION BY police_station, device_id ORDER BY began
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
    FROM duties
), clock_hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), ended, INTERVAL 1 HOUR)) AS top
    FROM trimmed WHERE since < ended
), parts AS (
    SELECT police_station, hour(top) AS hour, NULL AS source_order,
           epoch_us(least(ended, top + INTERVAL 1 HOUR)) - epoch_us(greatest(since, top)) AS micros
    FROM clock_hours
    UNION ALL
    SELECT d.police_station, hour(created_datetime), source_order, 0
    FROM clean_events e
    JOIN duties d
      ON d.device_id = e.device_id AND created_datetime >= began AND created_datetime < ended
    UNION ALL
    SELECT police_station, unnest(range(24)), NULL, 0
    FROM (SELECT DISTINCT police_station FROM duties)
)
SELECT police_station, hour::INTEGER AS hour, sum(micros) / 3.6e9 AS duty_hours,
       count(DISTINCT source_order) AS tickets, tickets / nullif(duty_hours, 0) AS tickets_per_hour
FROM parts
GROUP BY police_station, hour
