WITH bounds AS (
    SELECT ticker, min(id) AS min_id, max(id) AS max_id FROM ticker_messages GROUP BY ticker
)
SELECT collection_name AS ticker, messages, messages = 0 AS is_empty, min_id, max_id,
       oldest.created_at AS first_created_at, newest.created_at AS last_created_at
FROM collection_sizes
LEFT JOIN bounds b ON b.ticker = collection_name
LEFT JOIN ticker_messages oldest ON oldest.ticker = b.ticker AND oldest.id = min_id
LEFT JOIN ticker_messages newest ON newest.ticker = b.ticker AND newest.id = max_id
WHERE store_kind = 'ticker'
