SELECT term_code, (activity_date AT TIME ZONE 'UTC')::DATE AS activity_day,
       count(*) FILTER (rsts_code IN ('RE', 'RW')) AS adds, count(*) - adds AS drops,
       adds - drops AS net_change
FROM (SELECT DISTINCT * EXCLUDE (credit_hr) FROM registrations WHERE rsts_code <> '')
GROUP BY 1, 2
