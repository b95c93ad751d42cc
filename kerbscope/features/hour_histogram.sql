-- Events per UTC hour.
-- uses: placed_events
SELECT hour, count(*) AS violation_events FROM placed_events WHERE hour IS NOT NULL GROUP BY hour
