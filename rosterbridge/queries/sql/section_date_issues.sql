SELECT file_id, sheet_name, 1::BIGINT AS row_no, 'missing_columns' AS reason,
       array_to_string(missing, ',') AS detail
FROM sheet_headers
WHERE len(missing) > 0
UNION ALL
SELECT file_id, sheet_name, row_no, if(section_id = '', 'missing_id', 'no_dates'),
       nullif(section_id, '')
FROM sheet_records
WHERE section_id = '' OR start_at || end_at = ''
