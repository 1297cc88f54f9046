SELECT DISTINCT
    concat(s.term_code, s.subj_code, s.crse_numb, s.seq_numb, s.crn) AS course_id,
    concat(s.term_code, s.crn) AS section_id,
    concat(s.subj_code, ' ', s.crse_numb, ' ', s.seq_numb) AS short_name,
    v.title AS long_name, s.term_code AS term_id, a.account_id, 'active' AS status,
    concat(s.term_code, s.crn) AS integration_id, a.course_format AS format,
    concat(strftime(s.ptrm_start_date, '%Y-%m-%d'), 'T08:00:00Z') AS start_date,
    concat(strftime(s.ptrm_end_date, '%Y-%m-%d'), 'T23:59:00Z') AS end_date
FROM class_sections s
JOIN catalog_as_of v USING (term_code, crn)
JOIN section_accounts a USING (term_code, crn)
WHERE s.ssts_code = 'A'
