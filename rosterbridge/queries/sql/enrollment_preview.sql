SELECT course_id,
    (row_number() OVER (
        PARTITION BY course_id
        ORDER BY enrollment_id, user_id, course_section_id NULLS LAST, type,
                 enrollment_state NULLS LAST, invitation_accepted NULLS LAST, user_name NULLS LAST
    ))::INTEGER AS line_no,
    enrollment_id, user_id, course_section_id, type, enrollment_state, invitation_accepted,
    user_name, greatest(count(*) OVER (PARTITION BY course_id) - 10, 0) AS more_rows
FROM enrollment_listing
QUALIFY line_no <= 10
