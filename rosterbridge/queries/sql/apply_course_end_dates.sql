SELECT c.id, c.sis_course_id, c.workflow_state, coalesce(u.end_at, c.end_at) AS end_at,
    if(u.course_id IS NULL, c.restrict_enrollments_to_course_dates, true)
        AS restrict_enrollments_to_course_dates,
    u.course_id IS NOT NULL AND (
        c.end_at IS DISTINCT FROM u.end_at OR c.restrict_enrollments_to_course_dates IS NOT TRUE
    ) AS changed
FROM lms_courses c
LEFT JOIN course_end_date_changes u ON u.course_id = c.id
