SELECT term_code, crn, count(*) AS event_count, min(activity_date) AS first_at,
       max(activity_date) AS last_at
FROM registrations r
WHERE NOT EXISTS (
    SELECT 1 FROM tracking_rows t
    WHERE t.kind = 'section' AND t.term = r.term_code AND t.crn = r.crn
)
GROUP BY term_code, crn
