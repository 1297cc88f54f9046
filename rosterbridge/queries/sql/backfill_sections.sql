SELECT s.term, s.crn, s.course_id, s.section_id, c.sis_course_id, s.sis_section_id
FROM parse_section_ids s
JOIN courses_snapshot c ON c.id = s.course_id AND c.term_code = s.term
QUALIFY row_number() OVER (
    PARTITION BY s.term, s.section_id ORDER BY s.course_id DESC, s.sis_section_id DESC
) = 1
