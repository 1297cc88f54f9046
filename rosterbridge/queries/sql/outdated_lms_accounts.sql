SELECT *,
       (SELECT min(campus_id) FROM stripped_ids i WHERE is_current AND i.pidm = a.pidm) AS current_id
FROM (
    SELECT u.id AS lms_user_id, u.sis_user_id,
           CASE WHEN count(DISTINCT i.pidm) = 1 THEN min(i.pidm) END AS pidm
    FROM users_snapshot u
    LEFT JOIN stripped_ids i
        ON i.campus_id = regexp_replace(u.sis_user_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    WHERE u.sis_user_id <> ''
      AND NOT EXISTS (SELECT 1 FROM stripped_ids c WHERE c.is_current AND c.campus_id = u.sis_user_id)
    GROUP BY 1, 2
) a
