SELECT * FROM section_date_changes
WHERE section_id NOT IN (SELECT id::VARCHAR FROM lms_sections)
