-- Unvalidated tickets with the updates that validate them within 14 days.
-- uses: text_instants
SELECT source_order, update_order, t.id, u.validation_status,
       (epoch_us(u.instant) - epoch_us(t.instant)) / 3.6e9 AS lag_hours
FROM (FROM violation_records JOIN text_instants ON text = created_datetime) t
LEFT JOIN (FROM record_updates JOIN text_instants ON text = validation_timestamp) u
       ON u.id = t.id AND u.instant BETWEEN t.instant AND t.instant + INTERVAL 336 HOUR
WHERE t.id IS NOT NULL AND t.validation_timestamp IS NULL
