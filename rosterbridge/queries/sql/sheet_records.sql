-- The data records of the accepted date sheets.
SELECT file_id, sheet_name, landed_at, row_no, picked[1] AS section_id, picked[2] AS start_at,
       picked[3] AS end_at
FROM (
    SELECT *,
        list_transform(
            ['lms_section_id', 'sectionStartDate', 'sectionEndDate'],
            lambda heading: regexp_replace(
                coalesce(cells[len(header) + 1 - list_position(list_reverse(header), heading)], ''),
                '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
            )
        ) AS picked
    FROM sheet_headers
    JOIN sheet_rows USING (file_id)
    WHERE len(missing) = 0 AND row_no > 1
)
