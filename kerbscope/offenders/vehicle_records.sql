-- The first event of each plate and ticket.
-- uses: placed_events
FROM placed_events
WHERE vehicle_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_number, id ORDER BY source_order) = 1
