-- Each section date change with what the LMS last said about its section.
SELECT c.*, r.error_text,
    CASE
        WHEN r.file_id IS NULL THEN 'pending'
        WHEN r.http_status < 400 THEN 'succeeded'
        ELSE 'failed'
    END AS update_state
FROM section_date_changes c
JOIN sheet_headers h USING (file_id)
LEFT JOIN latest_replies r
       ON r.kind = 'section_reply' AND r.subject = c.section_id AND r.landed_at >= h.landed_at
