SELECT file_id, row_no, section_id, start_at, end_at
FROM sheet_records
WHERE section_id <> '' AND start_at || end_at <> ''
