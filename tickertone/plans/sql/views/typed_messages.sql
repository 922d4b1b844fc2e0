-- Every stored message with its tag, stance and time.
SELECT m.*, m.sentiment.class AS sentiment_class, t.message_time, t.trading_day,
       CASE WHEN lower(m.sentiment.class) IN ('bullish', 'bearish')
            THEN lower(m.sentiment.class) END AS stance
FROM ticker_messages m LEFT JOIN readable_times t ON m.created_at = t.created_at
