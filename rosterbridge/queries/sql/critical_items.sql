SELECT term_code, course_id, course_name, count(*) AS matching_sections,
       list(section_name ORDER BY section_no) AS section_names,
       row_number() OVER (PARTITION BY term_code ORDER BY course_id) AS item_no,
       item_no <= 10 AS in_summary
FROM unpublished_detailed_report
GROUP BY term_code, course_id, course_name
