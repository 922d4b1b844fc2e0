WITH stores AS (
    SELECT 'ticker' AS store_kind, 100 AS large_above, count(DISTINCT id) AS distinct_ids
    FROM ticker_messages
    UNION ALL SELECT 'user', 50, count(DISTINCT id) FROM user_messages
)
SELECT store_kind, count(c.messages) AS collections,
       count(*) FILTER (c.messages = 0) AS empty_collections,
       count(*) FILTER (c.messages > large_above) AS large_collections,
       coalesce(sum(c.messages), 0)::BIGINT AS messages, distinct_ids,
       coalesce(max(c.messages), 0) AS largest_size
FROM stores LEFT JOIN collection_sizes c USING (store_kind)
GROUP BY store_kind, distinct_ids
