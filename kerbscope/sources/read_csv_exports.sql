-- The records of the files whose name marks them as exports.
-- uses: export_records
SELECT * FROM export_records WHERE file_name GLOB '*police*violation*anonymized*.csv'
