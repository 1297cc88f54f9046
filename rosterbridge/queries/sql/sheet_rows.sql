-- The records of every date sheet as lists of cells, the header being row 1.
WITH tokens AS (
    -- A token is a cell together with the comma or line break that ends it.
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id,
            regexp_extract_all(
                regexp_replace(body, '^\x{FEFF}', ''), '("(?:[^"]|"")*"?)?[^,\r\n]*[,\r\n]?'
            ) AS found
        FROM landed_files
        WHERE kind = 'date_sheet'
    )
), cells AS (
    SELECT file_id, place, token, replace(part.quoted, '""', '"') || part.bare AS cell,
        count(*) FILTER (part.ending <> ',') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM (
        SELECT *,
            regexp_extract(
                token, '(?:"((?:[^"]|"")*)"?)?([^,\r\n]*)([,\r\n]?)', ['quoted', 'bare', 'ending']
            ) AS part
        FROM tokens
    )
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) AS row_no,
       list(cell ORDER BY place) AS cells
FROM cells
GROUP BY file_id, line
HAVING bool_or(regexp_matches(token, '[^\r\n]'))
