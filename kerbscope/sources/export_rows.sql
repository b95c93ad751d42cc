-- Every record of every export file as a list of fields, with its file's header.
WITH files AS (
    SELECT file_name,
           list_filter(
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+'),
               lambda record: record <> chr(13)) AS records
    FROM export_files
), split AS (
    SELECT file_name,
           generate_subscripts(records, 1) - 1 AS record_no,
           regexp_extract_all(
               regexp_replace(unnest(records), '\r$', '') || ',',
               '("(?:[^"]|"")*"|[^,]*),', 1) AS quoted
    FROM files
), unquoted AS (
    SELECT file_name, record_no,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS fields
    FROM split
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header
FROM unquoted
