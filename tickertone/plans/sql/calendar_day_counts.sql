SELECT ticker, message_time::DATE AS calendar_day, count(*) FILTER (stance = 'bullish') AS bullish,
       count(*) FILTER (stance = 'bearish') AS bearish
FROM counted_messages GROUP BY 1, 2
