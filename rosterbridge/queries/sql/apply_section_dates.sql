SELECT s.id, s.course_id,
       if(c.file_id IS NULL, s.start_at, nullif(c.start_at, '')) AS start_at,
       if(c.file_id IS NULL, s.end_at, nullif(c.end_at, '')) AS end_at,
       c.file_id, c.row_no
FROM lms_sections s
LEFT JOIN stream_date_sheets c ON c.section_id = s.id::VARCHAR
