SELECT id AS section_id, course_id, sis_section_id,
    CASE
        WHEN len(string_split(sis_section_id, ':')) IN (2, 3) THEN 'legacy'
        WHEN regexp_full_match(sis_section_id, '\p{Nd}{6}[\pL\p{Nd}_]+') THEN 'canonical'
        ELSE 'unparsable'
    END AS id_form,
    CASE id_form
        WHEN 'legacy' THEN split_part(sis_section_id, ':', 1)
        WHEN 'canonical' THEN sis_section_id[1:6]
    END AS term,
    CASE id_form
        WHEN 'legacy' THEN split_part(sis_section_id, ':', 2)
        WHEN 'canonical' THEN sis_section_id[7:]
    END AS crn
FROM lms_sections
