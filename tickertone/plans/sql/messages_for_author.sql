SELECT id, created_at, sentiment.class AS sentiment_class, body
FROM user_messages WHERE author = lower('QuorvelWire')
