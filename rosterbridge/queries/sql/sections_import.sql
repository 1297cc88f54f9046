SELECT DISTINCT e.term_id AS term_code, e.section_id, e.course_id, e.short_name AS name, e.status,
       e.start_date, e.end_date, e.integration_id
FROM courses_extract e
JOIN courses_import USING (term_id, course_id)
