-- Events per UTC weekday.
-- uses: clean_events
SELECT dayname(created_datetime) AS day_of_week, count(*) AS violation_events
FROM clean_events
WHERE created_datetime IS NOT NULL
GROUP BY ALL
