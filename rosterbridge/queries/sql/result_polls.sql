-- The poll that ended each import.
SELECT import_id, file_id, poll_no, doc, doc ->> '$.workflow_state' AS workflow_state
FROM import_polls
WHERE poll_no <= 360 AND workflow_state IN (
    'imported', 'imported_with_messages', 'failed', 'failed_with_messages', 'aborted'
)
QUALIFY poll_no = min(poll_no) OVER (PARTITION BY import_id)
