SELECT t.term_code, c.id, c.sis_course_id, c.name, c.course_code, c.account_id,
       c.enrollment_term_id, c.workflow_state, c.end_at, c.syllabus_body
FROM lms_courses c
JOIN term_ids t ON t.lms_term_id = c.enrollment_term_id
