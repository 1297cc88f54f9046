SELECT o.term_code, o.import_id, o.outcome, e.term_code IS NOT NULL AS stats_saved,
       coalesce(e.enrollment_rows, g.previous_rows) AS guard_rows,
       b.sections AS gathered_sections, b.enrollments AS gathered_enrollments,
       CASE WHEN b.term IS NOT NULL THEN 0 WHEN o.outcome <> 'running' THEN 1 END AS exit_code
FROM (
    SELECT * FROM import_outcomes
    WHERE term_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY term_code ORDER BY started_at DESC, import_id DESC) = 1
) o
LEFT JOIN (SELECT term_code, count(*) AS enrollment_rows FROM enrollments_import GROUP BY 1) e
       ON e.term_code = o.term_code AND o.outcome = 'succeeded'
LEFT JOIN guard_statistics g ON g.term_code = o.term_code
LEFT JOIN backfill_dry_run b ON b.term = o.term_code AND o.outcome = 'succeeded'
