-- Every date sheet with its header and the required columns that it lacks.
SELECT f.file_id, f.subject AS sheet_name, f.landed_at, h.cells AS header,
    list_filter(
        ['lms_section_id', 'sectionStartDate', 'sectionEndDate'],
        lambda heading: NOT coalesce(list_contains(h.cells, heading), false)
    ) AS missing
FROM landed_files f
LEFT JOIN sheet_rows h ON h.file_id = f.file_id AND h.row_no = 1
WHERE f.kind = 'date_sheet'
