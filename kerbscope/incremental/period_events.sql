-- The corrected events of the six weeks that end with the newest of them.
-- uses: restated_events
SELECT * FROM restated_events
WHERE change <> 'withdrawn'
QUALIFY created_datetime::DATE > max(created_datetime::DATE) OVER () - 42
