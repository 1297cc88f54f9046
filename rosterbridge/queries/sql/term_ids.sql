-- The LMS term of each code.
SELECT sis_term_id AS term_code, id AS lms_term_id, name AS term_name,
       count(*) OVER (PARTITION BY sis_term_id) AS candidates
FROM terms_snapshot
WHERE sis_term_id IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY sis_term_id)
