SELECT term_code, new_courses, new_sections,
       if(new_courses + new_sections = 0, 'batch', 'standard') AS upload_mode,
       CASE WHEN new_courses + new_sections = 0 THEN lms_term_id END AS batch_term_id
FROM (
    SELECT term_code, lms_term_id,
           (SELECT count(*) FROM courses_import c WHERE c.term_id = t.term_code) AS new_courses,
           (SELECT count(*) FROM sections_import s WHERE s.term_code = t.term_code) AS new_sections
    FROM resolve_terms t
)
