-- When all enrollments arrive in one batch. Otherwise the first to arrive gives the details.
SELECT term, crn, enrollment_id, course_id, section_id, type, pidm, user_id, url
FROM merge_tracked_enrollments
WHERE inserted
