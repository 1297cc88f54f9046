-- Each term's unpublished courses.
SELECT * REPLACE (coalesce(course_code, 'N/A') AS course_code)
FROM courses_snapshot
WHERE workflow_state = 'unpublished'
