SELECT * FROM (
    SELECT r.pidm, r.term_code, r.crn, nullif(r.rsts_code, '') AS rsts_code, r.activity_date,
        CASE
            WHEN coalesce(r.rsts_code, '') = '' THEN 'no_status'
            WHEN s.code IS NULL THEN 'unknown_status'
            WHEN s.incl_sect_enrl IS DISTINCT FROM 'Y' THEN 'not_counted'
            WHEN r.pidm NOT IN (SELECT pidm FROM current_identities) THEN 'no_identity'
            WHEN r.pidm NOT IN (
                SELECT pidm FROM current_identities WHERE first_name || last_name IS NOT NULL
            ) THEN 'missing_name'
            WHEN r.pidm NOT IN (SELECT integration_id FROM students_extract) THEN 'placeholder'
        END AS reason
    FROM registrations r
    LEFT JOIN status_codes s ON s.code = r.rsts_code
)
WHERE reason IS NOT NULL
