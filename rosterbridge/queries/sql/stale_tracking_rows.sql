SELECT * FROM (
    SELECT t.kind, t.term, t.crn, t.course_id, t.section_id, t.enrollment_id, t.pidm,
        CASE
            WHEN t.term IS NULL OR t.crn IS NULL OR t.course_id IS NULL OR t.section_id IS NULL
                THEN 'null_key'
            WHEN t.kind = 'section' THEN CASE WHEN s.term IS NULL THEN 'not_gathered' END
            WHEN t.enrollment_id IS NULL THEN 'null_key'
            WHEN e.pidms IS NULL THEN 'not_gathered'
            WHEN len(e.pidms) > 0 AND list_contains(e.pidms, t.pidm) IS NOT TRUE THEN 'wrong_pidm'
        END AS reason
    FROM tracking_rows t
    LEFT JOIN backfill_sections s USING (term, crn, course_id, section_id)
    LEFT JOIN (
        SELECT term, crn, course_id, section_id, enrollment_id, list_distinct(list(pidm)) AS pidms
        FROM backfill_enrollments
        GROUP BY ALL
    ) e USING (term, crn, course_id, section_id, enrollment_id)
    WHERE t.kind IN ('section', 'enrollment')
)
WHERE reason IS NOT NULL
