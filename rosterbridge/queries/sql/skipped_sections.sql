SELECT c.term_code AS term, s.course_id, s.section_id, s.sis_section_id, s.term AS parsed_term,
       if(s.id_form = 'unparsable', 'unparsable', 'foreign_term') AS reason
FROM parse_section_ids s
JOIN courses_snapshot c ON c.id = s.course_id
WHERE s.term IS DISTINCT FROM c.term_code
