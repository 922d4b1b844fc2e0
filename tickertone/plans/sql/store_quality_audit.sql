SELECT m.ticker, count(*) AS messages,
       count(*) FILTER (m.message_time IS NULL) AS unreadable,
       count(m.message_time) FILTER (sentiment_class IS NULL) AS untagged,
       count(m.message_time) FILTER (sentiment_class IS NOT NULL AND stance IS NULL) AS other_class,
       count(m.message_time) FILTER (stance IS NOT NULL) AS usable,
       count(*) FILTER (author IS NULL) AS no_author,
       count(*) FILTER (gap_seconds < 0) AS out_of_order
FROM typed_messages m LEFT JOIN neighbouring_messages n ON n.ticker = m.ticker AND n.id = m.id
GROUP BY m.ticker
