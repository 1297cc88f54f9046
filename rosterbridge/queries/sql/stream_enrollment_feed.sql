SELECT term_code, crn, pidm, term_code || crn AS section_id,
       (SELECT min(campus_id) FROM current_identities i WHERE i.pidm = r.pidm) AS user_id,
       if(bool_or(rsts_code IN ('RE', 'RW')), 'active', 'deleted') AS status,
       activity_date AS changed_at
FROM (
    SELECT * FROM registrations
    QUALIFY rank() OVER (PARTITION BY term_code, crn, pidm ORDER BY activity_date DESC) = 1
) r
GROUP BY term_code, crn, pidm, activity_date
