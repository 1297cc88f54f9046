SELECT s.id AS section_id, s.course_id, s.start_at, d.day AS start_day,
       year(d.day)::VARCHAR
           || CASE WHEN month(d.day) >= 8 THEN '10' WHEN month(d.day) >= 5 THEN '30' ELSE '20' END
           AS calendar_term
FROM lms_sections s
LEFT JOIN readable_days d ON d.stamp = s.start_at
