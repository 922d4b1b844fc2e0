SELECT * FROM typed_messages WHERE message_time IS NOT NULL
