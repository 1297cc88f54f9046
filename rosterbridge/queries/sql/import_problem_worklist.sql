SELECT entity, sis_id, count(*) AS messages, count(DISTINCT import_id) AS imports,
       max(started_at) AS last_seen_at,
       first(message ORDER BY started_at DESC, message) AS last_message,
       any_value(in_lms) AS in_lms
FROM (
    SELECT import_id, message,
           unnest(list_distinct(regexp_extract_all(message, '[A-Za-z0-9]+'))) AS sis_id
    FROM all_import_messages
)
JOIN import_outcomes USING (import_id)
JOIN (
    SELECT 'user' AS entity, campus_id AS sis_id,
           EXISTS (SELECT 1 FROM users_snapshot WHERE sis_user_id = campus_id) AS in_lms
    FROM stripped_ids
    UNION
    SELECT 'section', term_code || crn,
           EXISTS (SELECT 1 FROM lms_sections WHERE sis_section_id = term_code || crn)
    FROM class_sections
) USING (sis_id)
GROUP BY entity, sis_id
