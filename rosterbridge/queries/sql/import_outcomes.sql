SELECT p.import_id, p.term_code, p.landed_at AS started_at,
    CASE
        WHEN r.workflow_state LIKE 'imported%' THEN 'succeeded'
        WHEN r.workflow_state IS NOT NULL THEN 'failed'
        WHEN p.all_polls >= 360 THEN 'timeout'
        ELSE 'running'
    END AS outcome,
    r.workflow_state, r.file_id AS result_file_id,
    coalesce(r.poll_no, least(p.all_polls, 360)) AS polls
FROM import_polls p
LEFT JOIN result_polls r USING (import_id)
WHERE p.poll_no = 1
