-- The array elements that have an integer id.
SELECT reply_id, pos::INTEGER AS pos, ticker, max_id,
       try_cast(json_extract_string(element, '$.id') AS BIGINT) AS id,
       json_extract_string(element, '$.author') AS author,
       json_extract_string(element, '$.created_at') AS created_at,
       json_extract_string(element, '$.sentiment.class') AS sentiment_class,
       json_extract_string(element, '$.body') AS body
FROM (
    SELECT reply_id, ticker, max_id, unnest(range(elements)) AS pos,
           unnest(json_extract(messages, '$[*]')) AS element
    FROM opened_replies
)
WHERE json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
