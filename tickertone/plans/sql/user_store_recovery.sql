SELECT ticker, id, author, created_at, sentiment_class, body
FROM (
    SELECT id, author, created_at, sentiment.class AS sentiment_class, body,
           lower(unnest(regexp_extract_all(body,
               '(?:^|[^A-Za-z0-9])\$([A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*)', 1))) AS ticker
    FROM user_messages WHERE id IS NOT NULL AND sentiment.class IS NOT NULL
)
SEMI JOIN (SELECT ticker FROM catalogued_tickers UNION SELECT ticker FROM ticker_messages)
    USING (ticker)
ANTI JOIN (SELECT ticker, id FROM ticker_messages) USING (ticker, id)
QUALIFY row_number() OVER (
    PARTITION BY ticker, id ORDER BY author, created_at NULLS LAST, sentiment_class, body
) = 1
