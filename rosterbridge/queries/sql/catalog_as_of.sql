SELECT DISTINCT s.term_code, s.crn, s.subj_code, s.crse_numb, v.eff_term,
       nullif(v.title, '') AS title
FROM class_sections s
JOIN catalog_versions v
  ON v.subj_code = nullif(s.subj_code, '') AND v.crse_numb = nullif(s.crse_numb, '')
 AND v.eff_term <= s.term_code
QUALIFY rank() OVER (PARTITION BY s.term_code, s.crn ORDER BY v.eff_term DESC) = 1
