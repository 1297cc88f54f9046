SELECT subject AS fetch_name, count(*) AS pages, count(*) FILTER (NOT good) AS bad_pages,
       max(landed_at) AS saved_at,
       (epoch_us(TIMESTAMPTZ '2026-07-06 00:00:00+00') - epoch_us(saved_at)) / 86400e6 AS age_days,
       bad_pages = 0 AND age_days < 7 AS fresh
FROM user_pages
GROUP BY subject
