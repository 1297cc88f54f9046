SELECT term, crn, enrollment_id, user_id, sis_user_id,
       if(sis_user_id <> '', 'no_match', 'no_id') AS reason
FROM backfill_enrollments
WHERE pidm IS NULL
