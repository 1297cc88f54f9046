SELECT campus_id, pidm, count(*) OVER same_id AS holders, min(pidm) OVER same_id AS lowest_pidm
FROM (
    SELECT DISTINCT pidm,
           regexp_replace(campus_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS campus_id
    FROM current_identities
)
WHERE campus_id <> ''
WINDOW same_id AS (PARTITION BY campus_id)
QUALIFY holders > 1
