SELECT reply_id, pos, ticker, id, author, created_at, sentiment_class, body
FROM reply_elements WHERE max_id IS NULL OR id <= max_id
