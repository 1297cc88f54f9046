SELECT c.course_id, c.course_code, c.end_at,
       if(r.file_id IS NULL, 'pending', 'failed') AS update_state,
       coalesce(r.attempts, 0) AS attempts, r.error_text
FROM course_end_date_changes c
LEFT JOIN latest_replies r ON r.kind = 'course_reply' AND r.subject = c.course_id::VARCHAR
WHERE r.http_status IS DISTINCT FROM 200
