-- The LMS's enrollments with their campus id and the person who holds it.
SELECT e.*, (SELECT min(pidm) FROM current_identities i WHERE i.campus_id = e.campus_id) AS pidm
FROM (
    SELECT *, if(sis_user_id <> '', sis_user_id, "user".sis_user_id) AS campus_id
    FROM lms_enrollments
) e
