WITH pairs AS (
    SELECT s.*, c.course_id IS NOT NULL AS offered, c.long_name, c.short_name
    FROM courses_snapshot s
    LEFT JOIN course_candidates c ON c.term_id = s.term_code AND c.course_id = s.sis_course_id
    WHERE s.sis_course_id <> ''
)
SELECT term_code, id AS course_id, 'not_offered' AS finding, sis_course_id AS lms_value,
       NULL::VARCHAR AS registrar_value
FROM pairs WHERE NOT offered
UNION ALL
SELECT term_code, id, 'name', name, long_name
FROM pairs WHERE offered AND name IS DISTINCT FROM long_name
UNION ALL
SELECT term_code, id, 'code', course_code, short_name
FROM pairs WHERE offered AND course_code IS DISTINCT FROM short_name
