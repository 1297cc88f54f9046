SELECT id, sis_term_id, name, workflow_state, start_at, end_at
FROM lms_terms
WHERE workflow_state = 'active'
