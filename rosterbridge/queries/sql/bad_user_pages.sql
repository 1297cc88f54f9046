SELECT p.subject AS fetch_name, file_id, p.landed_at, f.http_status,
    CASE
        WHEN f.http_status = 200 THEN 'damaged_body'
        WHEN f.http_status <> 200 THEN 'error_status'
        ELSE 'no_reply'
    END AS reason
FROM user_pages p
JOIN landed_files f USING (file_id)
WHERE NOT p.good
