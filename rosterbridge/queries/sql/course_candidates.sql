-- One extract row per course.
SELECT * FROM courses_extract
QUALIFY row_number() OVER (
    PARTITION BY term_id, course_id ORDER BY section_id, long_name NULLS LAST
) = 1
