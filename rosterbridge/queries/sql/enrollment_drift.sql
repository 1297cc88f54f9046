SELECT * FROM (
    SELECT term_code, section_id, user_id, role,
        CASE
            WHEN status IS NULL THEN 'not_in_registrar'
            WHEN status = 'active' AND in_lms IS NULL THEN 'missing_in_lms'
            WHEN status = 'deleted' AND in_lms THEN 'not_removed'
        END AS finding
    FROM enrollments_import
    FULL JOIN (
        SELECT DISTINCT term AS term_code, term || crn AS section_id, sis_user_id AS user_id,
               lower(replace(type, 'Enrollment', '')) AS role, true AS in_lms
        FROM backfill_enrollments
    ) USING (term_code, section_id, user_id, role)
)
WHERE finding IS NOT NULL AND user_id <> ''
