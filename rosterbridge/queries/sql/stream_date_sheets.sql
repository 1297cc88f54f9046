SELECT section_id, start_at, end_at, file_id, row_no,
       count(*) OVER (PARTITION BY section_id) AS requests
FROM section_date_changes
JOIN sheet_headers USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY section_id ORDER BY landed_at DESC, file_id DESC, row_no DESC
) = 1
