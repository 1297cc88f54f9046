SELECT term_code AS term,
       (SELECT count(*) FROM backfill_sections s WHERE s.term = term_code) AS sections,
       (SELECT count(*) FROM backfill_enrollments e WHERE e.term = term_code) AS enrollments,
       (SELECT count(*) FROM skipped_sections k WHERE k.term = term_code) AS skipped_sections,
       0::BIGINT AS unresolved_users
FROM term_ids
