SELECT c.term_code,
       dense_rank() OVER (PARTITION BY c.term_code ORDER BY coalesce(c.name, ''), c.id)
           AS course_no,
       (row_number() OVER (PARTITION BY c.id ORDER BY s.place))::INTEGER AS section_no,
       c.id AS course_id, c.name AS course_name, c.course_code, c.account_id, c.workflow_state,
       c.sis_course_id, s.entry.id AS section_id, coalesce(s.entry.name, 'Unnamed') AS section_name,
       s.entry.start_at AS start_at, s.entry.end_at AS end_at,
       s.entry.sis_section_id AS sis_section_id
FROM unpublished_courses c
JOIN (
    SELECT id, unnest(sections) AS entry, generate_subscripts(sections, 1) AS place
    FROM lms_courses
) s USING (id)
JOIN readable_days d ON d.stamp = s.entry.start_at AND d.day = DATE '2026-07-07'
