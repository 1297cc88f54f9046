SELECT count(*) AS total, count(*) FILTER (update_state IS NULL) AS succeeded,
       count(*) FILTER (update_state = 'failed') AS failed,
       count(*) FILTER (update_state = 'pending') AS pending
FROM course_end_date_changes
LEFT JOIN course_update_resume USING (course_id)
