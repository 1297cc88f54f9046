-- What each term's latest statistics file says.
SELECT term_code,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN NOT json_exists(doc, '$.enrollment_rows') THEN 0
        WHEN json_type(doc, '$.enrollment_rows') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.enrollment_rows' AS BIGINT)
    END AS previous_rows
FROM (
    SELECT term_code, CASE WHEN json_valid(body) THEN body END AS doc
    FROM landed_files
    WHERE kind = 'guard_stats'
    QUALIFY row_number() OVER (PARTITION BY term_code ORDER BY landed_at DESC, file_id DESC) = 1
)
