SELECT (change_no - 1) // 100 + 1 AS batch_no, list(course_id ORDER BY course_id) AS course_ids,
       count(*)::INTEGER AS course_count, 'offer' AS event, end_at,
       restrict_enrollments_to_course_dates
FROM course_end_date_changes
GROUP BY batch_no, end_at, restrict_enrollments_to_course_dates
