SELECT h.file_id, len(h.missing) > 0 AS rejected,
       count(*) FILTER (update_state = 'succeeded') AS succeeded,
       count(*) FILTER (update_state = 'failed') AS failed,
       count(*) FILTER (update_state = 'pending') AS pending,
       count(r.row_no) - count(update_state) AS skipped,
       if(rejected OR failed > 0, 1, 0) AS exit_code
FROM sheet_headers h
LEFT JOIN sheet_records r USING (file_id)
LEFT JOIN section_update_states s ON s.file_id = r.file_id AND s.row_no = r.row_no
GROUP BY h.file_id, h.missing
