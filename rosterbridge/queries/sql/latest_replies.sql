-- The last reply about each course and each section.
SELECT *, count(*) OVER (PARTITION BY kind, subject) AS attempts,
    concat(
        coalesce('Status: ' || http_status::VARCHAR || ', Response: ', 'Request failed: '), body
    ) AS error_text
FROM landed_files
WHERE kind IN ('course_reply', 'section_reply')
QUALIFY row_number() OVER (PARTITION BY kind, subject ORDER BY landed_at DESC, file_id DESC) = 1
