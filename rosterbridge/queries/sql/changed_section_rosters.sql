SELECT course_id, course_section_id, enrollment_id, user_id, type, enrollment_state, user_name
FROM enrollment_listing
WHERE course_section_id IN (
    SELECT try_cast(split_part(section_id, '.', 1) AS BIGINT)
    FROM section_date_changes
    WHERE regexp_full_match(section_id, '\d+(\.0+)?')
)
