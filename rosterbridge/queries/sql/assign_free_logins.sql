WITH held AS (SELECT lower(login_id) AS login FROM users_snapshot WHERE login_id IS NOT NULL),
asked AS (
    SELECT *, regexp_replace(requested_login, '[0-9]*@students\.example$', '') AS stem,
           requested_login IN (FROM held)
               OR user_id > min(user_id) OVER (PARTITION BY requested_login) AS renumbered
    FROM (SELECT user_id, min(login_id) AS requested_login FROM users_import GROUP BY user_id)
),
taken AS (FROM held UNION SELECT requested_login FROM asked),
candidates AS (
    SELECT stem, unnest(
        range(2, 2 + users + (SELECT count(*) FROM taken WHERE starts_with(login, stem)))
    ) AS number
    FROM (SELECT stem, count(*) AS users FROM asked WHERE renumbered GROUP BY stem)
),
free AS (
    SELECT stem, true AS renumbered, stem || number || '@students.example' AS login,
           row_number() OVER (PARTITION BY stem ORDER BY number) AS place
    FROM candidates
    WHERE stem || number || '@students.example' NOT IN (FROM taken)
)
SELECT user_id, requested_login, coalesce(login, requested_login) AS login_id, renumbered
FROM (
    SELECT *, row_number() OVER (PARTITION BY stem, renumbered ORDER BY user_id) AS place FROM asked
)
LEFT JOIN free USING (stem, renumbered, place)
