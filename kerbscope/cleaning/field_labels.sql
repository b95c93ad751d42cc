-- One row per mention of a label in each distinct violation_type.
-- uses: raw_texts
WITH patterns AS (
    SELECT '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$' AS padding,
           $$(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')$$ AS item
), fields AS (
    SELECT DISTINCT violation_type, regexp_replace(violation_type, padding, '', 'g') AS body, p.*
    FROM (SELECT DISTINCT violation_type FROM raw_texts), patterns p
), items AS (
    SELECT violation_type, padding, unnest(CASE
        WHEN regexp_full_match(body, '\[\s*(?:' || item || '(?:\s*,\s*' || item || ')*)?\s*\]')
        THEN [if(starts_with(q, '"'), q, '"' || replace(q[2:-2], '"', '\"') || '"')::JSON ->> '$'
              FOR q IN regexp_extract_all(body, item)]
        WHEN body <> '' THEN [body] END) AS padded
    FROM fields
)
SELECT violation_type,
       regexp_replace(padded, padding, '', 'g') AS label,
       label IN (SELECT violation FROM parking_labels) AS is_parking
FROM items
