SELECT id AS enrollment_id, course_id, course_section_id, user_id, type, enrollment_state,
       invitation_accepted, sis_user_id, html_url, created_at, updated_at,
       "user".name AS user_name, "user".sis_user_id AS user_sis_user_id,
       "user".login_id AS user_login_id, grades.current_score AS grades_current_score,
       grades.current_grade AS grades_current_grade
FROM lms_enrollments
