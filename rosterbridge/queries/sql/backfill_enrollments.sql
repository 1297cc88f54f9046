SELECT s.term, s.crn, e.type, e.campus_id AS sis_user_id, e.pidm, e.user_id, e.id AS enrollment_id,
       e.course_id, s.section_id, left(coalesce(e.html_url, ''), 128) AS url, e.updated_at
FROM lms_members e
JOIN courses_snapshot c ON c.id = e.course_id
JOIN backfill_sections s ON s.term = c.term_code AND s.section_id = e.course_section_id
WHERE e.type IN ('StudentEnrollment', 'TeacherEnrollment') AND e.enrollment_state = 'active'
