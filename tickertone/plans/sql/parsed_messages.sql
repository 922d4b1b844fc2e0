SELECT ticker, id, author, message_time, hour(message_time) < 12 AS pre_trade, trading_day,
       sentiment_class IS NOT NULL AS tagged, stance, body
FROM typed_messages
