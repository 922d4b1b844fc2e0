-- Readable messages with the one of the next lower id.
SELECT ticker, id, message_time, lag(id) OVER by_id AS older_id,
       lag(message_time) OVER by_id AS older_time,
       date_diff('second', lag(message_time) OVER by_id, message_time) AS gap_seconds
FROM readable_messages
WINDOW by_id AS (PARTITION BY ticker ORDER BY id)
