-- Every collection of both stores, empty ones included.
SELECT store_kind, collection_name, sum(held)::BIGINT AS messages
FROM (
    SELECT store_kind, collection_name, 0 AS held FROM store_collections
    UNION ALL SELECT 'ticker', ticker, 1 FROM ticker_messages
    UNION ALL SELECT 'user', author, 1 FROM user_messages
)
GROUP BY store_kind, collection_name
