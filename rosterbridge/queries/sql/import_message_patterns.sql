SELECT severity, coalesce(file_name, '') AS file_name,
       regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS messages,
       count(DISTINCT import_id) AS imports, min(message) AS example
FROM all_import_messages
WHERE message IS NOT NULL
GROUP BY 1, 2, 3
