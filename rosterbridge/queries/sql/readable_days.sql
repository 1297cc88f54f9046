-- The local day of every readable timestamp text on a section.
SELECT stamp, try_cast(stamp[1:10] AS DATE) AS day
FROM (
    SELECT unnest([start_at, end_at]) AS stamp FROM lms_sections
    UNION
    SELECT unnest(sections).start_at FROM lms_courses
)
WHERE stamp[1:4] <> '0000' AND regexp_full_match(
    stamp,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
    || '(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?)?'
)
