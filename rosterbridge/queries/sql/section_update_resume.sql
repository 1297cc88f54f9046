SELECT s.file_id, s.row_no, s.section_id, s.start_at, s.end_at, s.update_state,
       if(s.update_state = 'failed', s.error_text, NULL) AS error_text
FROM section_update_states s
SEMI JOIN stream_date_sheets USING (file_id, row_no)
WHERE s.update_state <> 'succeeded'
