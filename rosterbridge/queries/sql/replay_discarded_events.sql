SELECT *,
    CASE
        WHEN section_id IS NULL THEN 'still_untracked'
        WHEN status = 'deleted' AND len(enrollment_ids) > 0 THEN 'drop'
        WHEN status = 'deleted' OR len(enrollment_ids) > 0 THEN 'none'
        WHEN user_id IS NULL THEN 'no_user'
        ELSE 'enroll'
    END AS action
FROM (
    SELECT term_code, crn, pidm, r.event_count, f.status, f.user_id, s.course_id, s.section_id,
           coalesce(e.ids, []) AS enrollment_ids
    FROM (SELECT term_code, crn, pidm, count(*) AS event_count FROM registrations GROUP BY ALL) r
    JOIN stream_untracked_registrations USING (term_code, crn)
    JOIN stream_enrollment_feed f USING (term_code, crn, pidm)
    LEFT JOIN (
        SELECT term AS term_code, crn, course_id, section_id FROM merge_tracked_sections
        QUALIFY row_number() OVER (PARTITION BY term, crn ORDER BY section_id, course_id) = 1
    ) s USING (term_code, crn)
    LEFT JOIN (
        SELECT term AS term_code, crn, pidm, list_sort(list(DISTINCT enrollment_id)) AS ids
        FROM merge_tracked_enrollments
        WHERE type = 'StudentEnrollment' AND enrollment_id IS NOT NULL
        GROUP BY ALL
    ) e USING (term_code, crn, pidm)
)
