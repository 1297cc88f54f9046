SELECT r.term_code, r.crn, r.pidm, r.activity_date AS registered_at,
       min(e.created_at) AS provisioned_at,
       (epoch_us(provisioned_at) - epoch_us(registered_at)) // 1000000 AS lag_seconds
FROM registrations r
LEFT JOIN (
    SELECT s.term, s.crn, m.pidm, m.created_at
    FROM lms_members m
    JOIN parse_section_ids s ON s.section_id = m.course_section_id
    WHERE m.type = 'StudentEnrollment'
) e ON e.term = r.term_code AND e.crn = r.crn AND e.pidm = r.pidm
   AND e.created_at BETWEEN r.activity_date AND r.activity_date + INTERVAL 168 HOURS
WHERE r.rsts_code IN ('RE', 'RW')
GROUP BY 1, 2, 3, 4
