SELECT term_code, coalesce(account_id::VARCHAR, 'Unknown') AS department, count(*) AS course_count,
       list(struct_pack(id, name, course_code, workflow_state) ORDER BY id) AS courses
FROM unpublished_courses
GROUP BY 1, 2
