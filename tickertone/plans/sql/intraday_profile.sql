WITH hours AS (
    SELECT ticker, count(*) AS total, unnest(range(24)) AS hour_no
    FROM readable_messages GROUP BY ticker
)
SELECT h.ticker, hour_no::INTEGER AS hour_of_day,
       CASE WHEN hour_no < 12 THEN 'pre_trade' WHEN hour_no < 20 THEN 'trading'
            ELSE 'after_close' END AS phase,
       count(id) AS messages, count(*) FILTER (stance = 'bullish') AS bullish,
       count(*) FILTER (stance = 'bearish') AS bearish, count(id) / total AS hour_share
FROM hours h LEFT JOIN readable_messages m ON m.ticker = h.ticker AND hour(message_time) = hour_no
GROUP BY h.ticker, hour_no, total
