SELECT course_id, id AS enrollment_id, user_id, min(created_at) AS invited_at
FROM (
    SELECT *, updated_at = max(updated_at) OVER (PARTITION BY course_id, id, user_id) AS is_latest
    FROM lms_enrollments
)
GROUP BY course_id, id, user_id
HAVING count(*) FILTER (is_latest AND enrollment_state IS DISTINCT FROM 'invited') = 0
