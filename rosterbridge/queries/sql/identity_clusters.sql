WITH RECURSIVE held AS (
    SELECT DISTINCT pidm,
           nullif(regexp_replace(campus_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS id
    FROM identities
), reachable (pidm, other) AS (
    SELECT pidm, pidm FROM held
    UNION
    SELECT r.pidm, b.pidm
    FROM reachable r
    JOIN held a ON a.pidm = r.other
    JOIN held b ON b.id = a.id
)
SELECT pidm, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY pidm
