-- The raw records with their times read and the hours from creation to validation.
-- uses: text_instants
SELECT r.*, created.instant AS created_at, validated.instant AS validated_at,
       (epoch_us(validated.instant) - epoch_us(created.instant)) / 3.6e9 AS lag_hours
FROM violation_records r
LEFT JOIN text_instants created ON created.text = r.created_datetime
LEFT JOIN text_instants validated ON validated.text = r.validation_timestamp
