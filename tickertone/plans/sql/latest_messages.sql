SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY id DESC)::INTEGER AS rank_no, id,
       created_at, sentiment.class AS sentiment_class, body
FROM ticker_messages QUALIFY rank_no <= 20
