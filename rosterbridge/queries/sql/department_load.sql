SELECT term_code, coalesce(a.account_id, 'ALL') AS account_id,
       coalesce(a.course_format, 'ALL') AS course_format, count(DISTINCT crn) AS sections,
       count(*) AS seats, count(DISTINCT pidm) AS students,
       sum(credit)::DECIMAL(20, 3) AS credit_hours
FROM (
    SELECT term_code, crn, pidm, coalesce(max(credit_hr), 0) AS credit
    FROM registrations
    JOIN class_sections USING (term_code, crn)
    WHERE rsts_code IN ('RE', 'RW') AND ssts_code = 'A'
    GROUP BY ALL
)
JOIN section_accounts a USING (term_code, crn)
GROUP BY term_code, ROLLUP (a.account_id, a.course_format)
