-- The events with their grid cell, date and hour.
-- uses: clean_events
SELECT *,
       round_even(latitude / 15e-4, 0)::BIGINT AS grid_row,
       round_even(longitude / 15e-4, 0)::BIGINT AS grid_col,
       created_datetime::DATE AS event_date,
       hour(created_datetime)::INTEGER AS hour
FROM clean_events
