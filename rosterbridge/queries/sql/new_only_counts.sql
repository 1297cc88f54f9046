SELECT term_code, entity, candidates, candidates - remaining AS skipped, remaining
FROM (
    SELECT term_code, 'users' AS entity, count(*) AS candidates,
           (SELECT count(*) FROM users_import i WHERE i.term_code = c.term_code) AS remaining
    FROM user_candidates c
    GROUP BY term_code
    UNION ALL
    SELECT term_id, 'courses', count(DISTINCT course_id),
           (SELECT count(*) FROM courses_import i WHERE i.term_id = e.term_id)
    FROM courses_extract e
    GROUP BY term_id
)
