SELECT term_code, user_id, if(email = '', user_id, lower(email)) AS login_id,
       '108' AS authentication_provider_id, first_name, last_name,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS full_name,
       trim(last_name || ', ' || first_name, ', ') AS sortable_name,
       email, 'active' AS status, integration_id::VARCHAR AS integration_id
FROM user_candidates c
WHERE NOT EXISTS (SELECT 1 FROM users_snapshot s WHERE s.sis_user_id = c.user_id)
