WITH RECURSIVE held AS (
    SELECT course_id, id AS section_id FROM lms_sections
    UNION
    SELECT course_id, section_id FROM tracking_rows
    WHERE course_id IS NOT NULL AND section_id IS NOT NULL
), reachable (course_id, other) AS (
    SELECT course_id, course_id FROM held
    UNION
    SELECT r.course_id, b.course_id
    FROM reachable r
    JOIN held a ON a.course_id = r.other
    JOIN held b ON b.section_id = a.section_id
)
SELECT r.course_id, min(r.other) AS group_id, count(DISTINCT r.other) AS group_courses,
       count(DISTINCT h.section_id) AS group_sections
FROM reachable r
JOIN held h ON h.course_id = r.other
GROUP BY r.course_id
HAVING group_courses > 1
