SELECT * FROM (
    SELECT login_id, user_id, count(*) OVER (PARTITION BY login_id) AS new_users,
           (SELECT count(DISTINCT s.id) FROM users_snapshot s WHERE lower(s.login_id) = n.login_id)
               AS lms_users
    FROM (SELECT DISTINCT login_id, user_id FROM users_import) n
)
WHERE new_users + lms_users >= 2
