SELECT * FROM readable_messages WHERE stance IS NOT NULL
