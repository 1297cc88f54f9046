-- Every error and warning of every ended import.
SELECT import_id, severity, message_no::INTEGER AS message_no, entry ->> '$[0]' AS file_name,
       entry ->> '$[1]' AS message, total_messages
FROM (
    SELECT import_id, severity, unnest(entries) AS entry,
           generate_subscripts(entries, 1) AS message_no, len(entries) AS total_messages
    FROM (
        SELECT import_id, 'error' AS severity,
               json_extract(doc, '$.processing_errors[*]') AS entries
        FROM result_polls
        UNION ALL
        SELECT import_id, 'warning', json_extract(doc, '$.processing_warnings[*]')
        FROM result_polls
    )
)
