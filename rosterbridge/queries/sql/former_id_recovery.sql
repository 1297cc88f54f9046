WITH normal_forms AS (
    SELECT id,
        translate(
            regexp_replace(id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS normal_id
    FROM (SELECT campus_id AS id FROM identities UNION SELECT sis_user_id FROM unresolved_users)
), traced AS (
    SELECT u.sis_user_id, u.enrollments, count(DISTINCT i.pidm) AS candidates,
           CASE WHEN candidates = 1 THEN min(i.pidm) END AS pidm
    FROM (SELECT sis_user_id, count(*) AS enrollments FROM unresolved_users GROUP BY 1) u
    JOIN normal_forms own ON own.id = u.sis_user_id AND own.id <> ''
    LEFT JOIN normal_forms alike ON alike.normal_id = nullif(own.normal_id, '')
    LEFT JOIN identities i ON i.campus_id = alike.id
    GROUP BY 1, 2
)
SELECT *, (SELECT min(campus_id) FROM current_identities i WHERE i.pidm = t.pidm) AS current_id
FROM traced t
