SELECT DISTINCT c.term_id AS term_code, c.section_id, c.course_id, c.short_name,
    (
        SELECT count(*) FROM enrollments_import e
        WHERE e.term_code = c.term_id AND e.section_id = c.section_id
          AND e.role = 'student' AND e.status = 'active'
    ) AS students
FROM courses_extract c
WHERE NOT EXISTS (
    SELECT 1 FROM enrollments_import e
    WHERE e.term_code = c.term_id AND e.section_id = c.section_id
      AND e.role = 'teacher' AND e.status = 'active' AND e.user_id IS NOT NULL
)
