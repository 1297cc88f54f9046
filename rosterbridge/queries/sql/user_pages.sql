-- The pages of the user listing, and whether each is a JSON array of objects.
SELECT *,
    coalesce(
        json_type(doc) = 'ARRAY'
        AND len(list_filter(json_type(doc, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0,
        false
    ) AS good
FROM (
    SELECT file_id, subject, landed_at,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
    FROM landed_files
    WHERE kind = 'users_page'
)
