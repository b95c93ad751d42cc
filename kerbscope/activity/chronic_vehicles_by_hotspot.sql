-- The ten chronic offenders most often ticketed at each hotspot.
-- uses: hotspot_events, repeat_offenders
SELECT cluster_id,
       (row_number() OVER (
           PARTITION BY cluster_id
           ORDER BY records_here DESC, violation_records DESC, vehicle_number
       ))::INTEGER AS place,
       * EXCLUDE (cluster_id)
FROM (
    SELECT cluster_id, vehicle_number, count(DISTINCT id) AS records_here, violation_records,
           max(created_datetime) AS last_seen_here
    FROM hotspot_events JOIN repeat_offenders USING (vehicle_number)
    WHERE cluster_id >= 0 AND is_chronic_5_plus
    GROUP BY ALL
)
WHERE records_here >= 1
QUALIFY place <= 10
