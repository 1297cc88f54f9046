SELECT * FROM (
    SELECT e.*,
        NOT EXISTS (SELECT 1 FROM users_snapshot u WHERE u.sis_user_id = e.user_id)
        AND NOT EXISTS (
            SELECT 1 FROM users_import u WHERE u.term_code = e.term_code AND u.user_id = e.user_id
        ) AS missing_user,
        NOT EXISTS (SELECT 1 FROM lms_sections s WHERE s.sis_section_id = e.section_id)
        AND NOT EXISTS (
            SELECT 1 FROM sections_import s
            WHERE s.term_code = e.term_code AND s.section_id = e.section_id
        ) AS missing_section
    FROM enrollments_import e
)
WHERE missing_user OR missing_section
