SELECT u.id AS lms_user_id, u.sis_user_id, u.name AS lms_name, i.pidm, i.registrar_name
FROM (SELECT DISTINCT id, sis_user_id, name FROM users_snapshot) u
JOIN (
    SELECT *,
        concat_ws(
            ' ',
            nullif(regexp_replace(first_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
            nullif(regexp_replace(last_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
        ) AS registrar_name
    FROM current_identities
) i ON i.campus_id = u.sis_user_id
WINDOW account AS (PARTITION BY u.id, u.sis_user_id, u.name)
QUALIFY count(*) FILTER (i.registrar_name = u.name) OVER account = 0
    AND row_number() OVER (account ORDER BY i.activity_date DESC, i.pidm, i.registrar_name) = 1
