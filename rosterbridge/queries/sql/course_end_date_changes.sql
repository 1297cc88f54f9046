SELECT id AS course_id, name, course_code, sis_course_id, workflow_state,
       '2026-08-07T17:00:00Z' AS end_at, true AS restrict_enrollments_to_course_dates,
       row_number() OVER (ORDER BY id) AS change_no, count(*) OVER () AS total_changes
FROM courses_snapshot
WHERE term_code = '202630' AND starts_with(sis_course_id, term_code)
