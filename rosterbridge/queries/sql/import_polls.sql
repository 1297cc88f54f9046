-- The status polls in order; doc is the body of a readable one.
SELECT * EXCLUDE (valid), CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS doc
FROM (
    SELECT subject AS import_id, file_id, term_code, landed_at,
           row_number() OVER (PARTITION BY subject ORDER BY file_id) AS poll_no,
           count(*) OVER (PARTITION BY subject) AS all_polls,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS valid
    FROM landed_files
    WHERE kind = 'import_poll'
)
