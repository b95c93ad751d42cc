-- The visits of the city's standing plan.
-- uses: requested_stops
SELECT * EXCLUDE (request_id) FROM requested_stops WHERE request_id IS NULL
