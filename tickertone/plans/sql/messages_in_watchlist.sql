SELECT ticker, id, author, created_at, sentiment.class AS sentiment_class, body
FROM ticker_messages
WHERE sentiment.class IS NOT NULL
  AND ticker IN (SELECT listed_name FROM listed_names WHERE list_name = 'export')
