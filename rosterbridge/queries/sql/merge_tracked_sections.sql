SELECT term, crn, course_id, section_id, sis_course_id, sis_section_id, false AS inserted
FROM tracking_rows
WHERE kind = 'section'
UNION ALL
SELECT s.*, true
FROM backfill_sections s
ANTI JOIN (SELECT * FROM tracking_rows WHERE kind = 'section') t
    USING (term, crn, course_id, section_id)
