SELECT ticker, message_time::DATE AS calendar_day, count(*) AS messages
FROM readable_messages GROUP BY 1, 2
