SELECT *, student_rows > 0 AS can_provision
FROM (
    SELECT term_code,
        (SELECT count(*) FROM students_extract s WHERE s.term_code = t.term_code) AS student_rows,
        (SELECT count(*) FROM courses_extract c WHERE c.term_id = t.term_code) AS course_rows,
        (SELECT count(*) FROM enrollments_extract e WHERE e.term_code = t.term_code)
            AS enrollment_rows
    FROM resolve_terms t
    WHERE in_registrar
)
