SELECT term_code, section_id, user_id, role, min(status) AS status
FROM enrollments_extract
GROUP BY ALL
