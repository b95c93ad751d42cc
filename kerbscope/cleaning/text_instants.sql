-- The UTC time that each readable time text stands for.
-- uses: raw_texts
WITH texts AS (
    SELECT DISTINCT unnest([created_datetime, modified_datetime, validation_timestamp]) AS text
    FROM raw_texts
    UNION
    SELECT unnest([started_at, ended_at]) FROM device_duties
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
        '(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?$',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']))
    FROM texts
)
SELECT text,
       try_cast(clock || fraction AS TIMESTAMP) - to_minutes(
           if(sign = '-', -1, 1) * (('0' || hours)::INTEGER * 60 + ('0' || minutes)::INTEGER)
       ) AS instant
FROM parts
WHERE instant IS NOT NULL AND NOT starts_with(text, '0000')
