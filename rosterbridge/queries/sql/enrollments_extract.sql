SELECT p.term_code, concat(p.term_code, p.crn) AS section_id, i.campus_id AS user_id, p.role,
       if(p.active, 'active', 'deleted') AS status
FROM (
    SELECT pidm, term_code, crn, 'student' AS role, rsts_code IN ('RE', 'RW') AS active
    FROM registrations
    WHERE nullif(rsts_code, '') IN (SELECT code FROM status_codes WHERE incl_sect_enrl = 'Y')
    UNION ALL
    SELECT pidm, term_code, crn, 'teacher', ssts_code = 'A'
    FROM teaching_assignments
    JOIN class_sections USING (term_code, crn)
    WHERE coalesce(primary_ind, '') IN ('Y', '')
) p
JOIN current_identities i USING (pidm)
