SELECT import_id, o.outcome, o.workflow_state, count(*) AS polls_seen,
       count(*) - count(p.doc) AS unreadable_polls, max(p.landed_at) AS last_seen_at
FROM import_outcomes o
JOIN import_polls p USING (import_id)
GROUP BY 1, 2, 3
