WITH listed AS (
    SELECT * FROM fetched_users
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recency, id ORDER BY file_id DESC, entry_no DESC) = 1
)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.name AS old_name, n.name AS new_name,
       o.sis_user_id AS old_sis_user_id, n.sis_user_id AS new_sis_user_id,
       o.login_id AS old_login_id, n.login_id AS new_login_id
FROM (SELECT * FROM listed WHERE recency = 1) n
FULL JOIN (SELECT * FROM listed WHERE recency = 2) o ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
   OR o.sis_user_id IS DISTINCT FROM n.sis_user_id OR o.login_id IS DISTINCT FROM n.login_id
