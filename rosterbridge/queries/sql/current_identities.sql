-- The identity rows in force, with empty text as null.
SELECT pidm, nullif(campus_id, '') AS campus_id, nullif(first_name, '') AS first_name,
       nullif(mi, '') AS mi, nullif(last_name, '') AS last_name, activity_date
FROM identities
WHERE coalesce(change_ind, '') = ''
