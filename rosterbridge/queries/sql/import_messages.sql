SELECT * FROM all_import_messages WHERE message_no <= 20
