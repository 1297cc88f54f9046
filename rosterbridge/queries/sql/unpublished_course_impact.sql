SELECT c.term_code, c.id AS course_id, c.id IN (SELECT course_id FROM critical_items) AS critical,
    count(DISTINCT e.user_id) FILTER (e.type = 'StudentEnrollment') AS waiting_students,
    coalesce(
        list_sort(list_distinct(list(e."user".login_id) FILTER (e.type = 'TeacherEnrollment'))), []
    ) AS teacher_logins
FROM unpublished_courses c
LEFT JOIN lms_enrollments e ON e.course_id = c.id AND e.enrollment_state IN ('active', 'invited')
GROUP BY c.term_code, c.id
