SELECT course_id, short_name, long_name, account_id, term_id, status, integration_id,
       format AS course_format
FROM course_candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM courses_snapshot s WHERE s.term_code = c.term_id AND s.sis_course_id = c.course_id
)
