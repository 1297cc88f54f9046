SELECT term_code, file_name,
    array_to_string(
        list_transform(cells, lambda cell: CASE
            WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
            ELSE coalesce(cell, '')
        END),
        ','
    ) AS csv_record
FROM (
    SELECT term_code, 'users.csv' AS file_name,
           [user_id, login_id, authentication_provider_id, first_name, last_name, full_name,
            sortable_name, email, status, integration_id] AS cells
    FROM users_import
    UNION ALL
    SELECT term_id, 'courses.csv',
           [course_id, short_name, long_name, account_id, term_id, status, integration_id,
            course_format]
    FROM courses_import
    UNION ALL
    SELECT term_code, 'sections.csv',
           [section_id, course_id, name, status, start_date, end_date, integration_id]
    FROM sections_import
    UNION ALL
    SELECT term_code, 'enrollments.csv', [section_id, user_id, role, status]
    FROM enrollments_import
)
WHERE term_code IN (SELECT term_code FROM students_extract)
