WITH followed AS (
    SELECT author, id, count(*) AS copies, list([lower(sentiment.class)]) AS tags
    FROM user_messages WHERE id IS NOT NULL GROUP BY author, id
), mined AS (
    SELECT id, count(*) AS tickers, list([lower(sentiment.class)]) AS tags
    FROM ticker_messages GROUP BY id
)
SELECT author, f.id, copies, coalesce(m.tickers, 0) AS tickers,
       CASE WHEN m.id IS NULL THEN 'missing'
            WHEN len(list_distinct(f.tags || m.tags)) = 1 THEN 'match'
            ELSE 'conflict' END AS status
FROM followed f LEFT JOIN mined m ON m.id = f.id
