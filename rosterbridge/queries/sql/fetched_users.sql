-- The users of every complete fetch; recency 1 is the latest fetch.
SELECT recency, file_id, entry_no::INTEGER AS entry_no,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(entry ->> '$.id' AS BIGINT) END AS id,
       entry ->> '$.name' AS name, entry ->> '$.sortable_name' AS sortable_name,
       entry ->> '$.sis_user_id' AS sis_user_id, entry ->> '$.login_id' AS login_id
FROM (
    SELECT f.recency, p.file_id, unnest(json_extract(p.doc, '$[*]')) AS entry,
           generate_subscripts(json_extract(p.doc, '$[*]'), 1) AS entry_no
    FROM user_pages p
    JOIN (
        SELECT fetch_name, row_number() OVER (ORDER BY saved_at DESC, fetch_name DESC) AS recency
        FROM snapshot_freshness
        WHERE bad_pages = 0
    ) f ON f.fetch_name = p.subject
)
