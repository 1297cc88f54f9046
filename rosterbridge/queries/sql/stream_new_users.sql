-- When all registrations arrive in one batch. Otherwise the first to arrive gives the details.
SELECT user_id, login_id, integration_id
FROM users_import
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY integration_id::BIGINT, login_id) = 1
