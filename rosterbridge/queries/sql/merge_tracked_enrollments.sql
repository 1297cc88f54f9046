SELECT term, crn, type, pidm, user_id, enrollment_id, course_id, section_id, url, false AS inserted
FROM tracking_rows
WHERE kind = 'enrollment'
UNION ALL
SELECT term, crn, type, pidm, user_id, enrollment_id, course_id, section_id, url, true
FROM backfill_enrollments e
ANTI JOIN (SELECT * FROM tracking_rows WHERE kind = 'enrollment') t
    USING (term, crn, enrollment_id, course_id, section_id)
WHERE pidm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY term, crn, enrollment_id, course_id, section_id
    ORDER BY updated_at, type, pidm, user_id, url
) = 1
