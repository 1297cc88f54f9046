-- One cleaned student per term and non-blank id.
SELECT term_code, integration_id, tidy[1] AS user_id, tidy[2] AS first_name,
       tidy[3] AS last_name, tidy[4] AS email
FROM (
    SELECT term_code, integration_id,
        list_transform(
            [student_id, first_name, last_name, email],
            lambda raw: regexp_replace(coalesce(raw, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        ) AS tidy
    FROM students_extract
)
WHERE tidy[1] <> ''
QUALIFY row_number() OVER (
    PARTITION BY term_code, tidy[1] ORDER BY integration_id, tidy[2], tidy[3], tidy[4]
) = 1
