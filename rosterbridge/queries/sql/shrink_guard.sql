SELECT term_code, current_rows, previous_rows,
    CASE WHEN previous_rows > 0 THEN (previous_rows - current_rows) / previous_rows * 100 END
        AS shrink_pct,
    CASE
        WHEN upload_mode = 'standard' THEN 'not_batch'
        WHEN current_rows = 0 THEN 'no_enrollments'
        WHEN NOT has_file THEN 'first_run'
        WHEN previous_rows IS NULL THEN 'bad_stats'
        WHEN shrink_pct > 20 THEN 'shrunk'
        ELSE 'ok'
    END AS verdict,
    verdict IN ('not_batch', 'first_run', 'ok') AS passed
FROM (
    SELECT m.term_code, m.upload_mode, g.previous_rows, g.term_code IS NOT NULL AS has_file,
           (SELECT count(*) FROM enrollments_import e WHERE e.term_code = m.term_code)
               AS current_rows
    FROM upload_mode m
    LEFT JOIN guard_statistics g ON g.term_code = m.term_code
)
