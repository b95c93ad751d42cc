-- Tickets opened, validated and waiting per station and day.
-- uses: record_lags
WITH tickets AS (
    FROM record_lags WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1 AND created_at IS NOT NULL
), changes AS (
    SELECT police_station, created_at::DATE AS backlog_date, 1 AS change FROM tickets
    UNION ALL
    SELECT police_station, greatest(created_at, validated_at)::DATE, -1
    FROM tickets WHERE validated_at IS NOT NULL
)
SELECT police_station, backlog_date,
       count(*) FILTER (change > 0) AS opened,
       count(*) FILTER (change < 0) AS validated,
       (sum(sum(change)) OVER (PARTITION BY police_station ORDER BY backlog_date))::BIGINT
           AS waiting
FROM changes
GROUP BY police_station, backlog_date
