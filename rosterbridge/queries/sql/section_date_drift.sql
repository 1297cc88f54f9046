SELECT DISTINCT r.term_code, r.crn, s.id AS section_id,
       r.ptrm_start_date::DATE AS registrar_start, opens.day AS lms_start,
       r.ptrm_end_date::DATE AS registrar_end, closes.day AS lms_end
FROM lms_sections s
JOIN (SELECT DISTINCT sis_section_id, term, crn FROM parse_section_ids) p USING (sis_section_id)
JOIN class_sections r ON r.term_code = p.term AND r.crn = p.crn AND r.ssts_code = 'A'
LEFT JOIN readable_days opens ON opens.stamp = s.start_at
LEFT JOIN readable_days closes ON closes.stamp = s.end_at
WHERE registrar_start IS DISTINCT FROM lms_start OR registrar_end IS DISTINCT FROM lms_end
