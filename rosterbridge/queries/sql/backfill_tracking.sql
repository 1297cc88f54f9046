SELECT d.term,
    (SELECT count(*) FROM merge_tracked_sections s WHERE s.term = d.term AND inserted) AS sections,
    (SELECT count(*) FROM merge_tracked_enrollments e WHERE e.term = d.term AND inserted)
        AS enrollments,
    d.skipped_sections,
    (SELECT count(*) FROM unresolved_users u WHERE u.term = d.term) AS unresolved_users
FROM backfill_dry_run d
