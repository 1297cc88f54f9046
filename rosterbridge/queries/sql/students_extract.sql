SELECT DISTINCT
    r.pidm AS integration_id, r.term_code, i.campus_id AS student_id, i.first_name,
    i.mi AS middle_name, i.last_name,
    lower(left(i.first_name, 1)) || lower(replace(i.last_name, '-', '')) || '1@students.example'
        AS email,
    if(sum(r.credit_hr) OVER (PARTITION BY r.pidm, r.term_code) >= 12, 'F', 'P') AS ft_pt_status
FROM registrations r
JOIN current_identities i USING (pidm)
WHERE nullif(r.rsts_code, '') IN (SELECT code FROM status_codes WHERE incl_sect_enrl = 'Y')
  AND NOT regexp_matches(lower(i.first_name), '(?s)do.*not.*use')
  AND NOT regexp_matches(lower(i.last_name), '(?s)do.*not.*use')
