-- Daily counts over stored and mined messages together.
SELECT ticker, (message_time - INTERVAL 12 HOUR)::DATE AS trading_day,
       count(*) FILTER (stance = 'bullish') AS bullish,
       count(*) FILTER (stance = 'bearish') AS bearish, count(*) FILTER (is_new) AS added
FROM (
    SELECT ticker, message_time, stance, false AS is_new FROM typed_messages
    UNION ALL SELECT ticker, message_time, lower(sentiment_class), true FROM mined_messages
)
WHERE message_time IS NOT NULL AND stance IN ('bullish', 'bearish')
GROUP BY 1, 2
