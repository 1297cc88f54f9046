-- Every campus id that is not blank, as an import would send it.
SELECT * FROM (
    SELECT pidm, coalesce(change_ind, '') = '' AS is_current,
           regexp_replace(campus_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS campus_id
    FROM identities
)
WHERE campus_id <> ''
