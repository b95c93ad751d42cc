-- The 100 plates with the most tickets.
-- uses: repeat_offenders
SELECT (row_number() OVER (ORDER BY violation_records DESC, vehicle_number))::INTEGER AS place, *
FROM repeat_offenders
QUALIFY place <= 100
