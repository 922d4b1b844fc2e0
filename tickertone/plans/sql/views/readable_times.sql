-- The time that each readable created_at text stands for.
SELECT created_at, message_time, (message_time - INTERVAL 12 HOUR)::DATE AS trading_day
FROM (
    SELECT created_at, try_strptime(
        regexp_extract(created_at,
            '^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{1,2}:\d{1,2}:\d{1,2}) -\d{1,6}$', 1),
        '%d %b %Y %H:%M:%S') AS message_time
    FROM (SELECT DISTINCT created_at FROM ticker_messages)
)
WHERE year(message_time) > 0
