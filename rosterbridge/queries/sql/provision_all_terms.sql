SELECT t.term_code,
    (SELECT count(*) FROM users_import u WHERE u.term_code = t.term_code) AS users,
    if(t.has_students, m.new_courses, 0) AS courses,
    if(t.has_students, m.new_sections, 0) AS sections,
    if(t.has_students, g.current_rows, 0) AS enrollments,
    t.lms_term_id,
    if(t.has_students, m.upload_mode, NULL) AS upload_mode,
    CASE
        WHEN NOT t.has_students THEN 'no_students'
        WHEN t.lms_term_id IS NULL THEN 'unknown_term'
        WHEN NOT g.passed THEN 'blocked'
        ELSE 'ready'
    END AS run_status
FROM (
    SELECT *, term_code IN (SELECT term_code FROM students_extract) AS has_students
    FROM resolve_terms
    WHERE in_registrar
) t
JOIN upload_mode m USING (term_code)
JOIN shrink_guard g USING (term_code)
