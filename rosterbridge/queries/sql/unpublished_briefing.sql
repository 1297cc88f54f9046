SELECT c.term_code, DATE '2026-07-07' AS target_date, count(*) AS unpublished_courses,
       count(i.course_id) AS matching_courses,
       coalesce(sum(i.matching_sections), 0)::BIGINT AS matching_sections
FROM unpublished_courses c
LEFT JOIN critical_items i ON i.course_id = c.id
GROUP BY c.term_code
