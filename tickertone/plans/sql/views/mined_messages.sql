-- The first tagged delivery of each message that is not stored yet.
SELECT *, try_strptime(
    regexp_extract(created_at,
        '^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) -\d{1,6}$', 1),
    '%d %b %Y %H:%M:%S') AS message_time
FROM reply_elements e
WHERE sentiment_class IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ticker_messages m WHERE m.ticker = e.ticker AND m.id = e.id)
QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY reply_id, pos) = 1
