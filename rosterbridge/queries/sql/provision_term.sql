SELECT term_code, file_name, row_count, row_count > 0 AS written, lms_term_id, upload_mode,
       run_status
FROM (
    SELECT asked.term_code, t.lms_term_id, p.upload_mode,
           coalesce(p.run_status, 'no_students') AS run_status,
           unnest(['users.csv', 'courses.csv', 'sections.csv', 'enrollments.csv']) AS file_name,
           coalesce(unnest([p.users, p.courses, p.sections, p.enrollments]), 0) AS row_count
    FROM (SELECT '202620' AS term_code) asked
    LEFT JOIN provision_all_terms p USING (term_code)
    LEFT JOIN term_ids t USING (term_code)
)
