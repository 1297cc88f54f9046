SELECT import_id, term_code, entity, row_count
FROM (
    SELECT o.import_id, o.term_code, e.key AS entity,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN try_cast(e.value AS BIGINT) END
               AS row_count
    FROM import_outcomes o
    JOIN result_polls r USING (import_id),
    LATERAL json_each(r.doc, '$.data.counts') e
    WHERE o.outcome = 'succeeded' AND json_type(r.doc, '$.data.counts') = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY o.import_id, e.key)
)
WHERE row_count <> 0
