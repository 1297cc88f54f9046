SELECT coalesce(r.term_code, t.term_code) AS term_code, t.lms_term_id, t.term_name,
       coalesce(t.candidates, 0) AS candidates, r.term_code IS NOT NULL AS in_registrar
FROM (SELECT term_code FROM registrations UNION SELECT term_code FROM class_sections) r
FULL JOIN term_ids t ON t.term_code = r.term_code
