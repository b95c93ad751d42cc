-- The corrected and the withdrawn events, in the columns of their report.
-- uses: restated_events
SELECT * EXCLUDE (junction_name) FROM restated_events
