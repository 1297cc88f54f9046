SELECT term_code, count(*) AS total, count(*) FILTER (role = 'student') AS students,
       count(*) FILTER (role = 'teacher') AS teachers,
       (sum(copies) - count(*))::BIGINT AS duplicates_dropped,
       count(*) FILTER (statuses = 2) AS status_conflicts
FROM (
    SELECT term_code, section_id, user_id, role, count(*) AS copies,
           count(DISTINCT status) AS statuses
    FROM enrollments_extract
    GROUP BY ALL
)
GROUP BY term_code
