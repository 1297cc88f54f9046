SELECT * EXCLUDE (recency) FROM fetched_users WHERE recency = 1
