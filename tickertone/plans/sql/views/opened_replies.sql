-- Each reply once, with its messages array if the payload is good.
SELECT *, json_array_length(messages)::INTEGER AS elements
FROM (
    SELECT reply_id, run_id, lower(ticker) AS ticker, max_id, fetched_at,
           CASE WHEN json_type(document, '$.messages') = 'ARRAY'
                THEN json_extract(document, '$.messages') END AS messages
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document
        FROM feed_replies
    )
)
