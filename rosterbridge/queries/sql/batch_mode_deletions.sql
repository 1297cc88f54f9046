SELECT b.term, b.section_id, b.crn, count(DISTINCT b.enrollment_id) AS enrolled,
       enrolled - count(DISTINCT b.enrollment_id) FILTER (e.role IS NOT NULL) AS omitted,
       enrolled = omitted AS emptied
FROM backfill_enrollments b
JOIN upload_mode m ON m.term_code = b.term AND m.upload_mode = 'batch'
LEFT JOIN enrollments_import e
       ON e.term_code = b.term AND e.section_id = b.term || b.crn AND e.user_id = b.sis_user_id
      AND e.role = lower(replace(b.type, 'Enrollment', ''))
GROUP BY b.term, b.section_id, b.crn
HAVING omitted > 0
