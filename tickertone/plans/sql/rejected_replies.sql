SELECT DISTINCT reply_id, run_id, lower(ticker) AS ticker, fetched_at,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '\s*') THEN 'no_payload'
            WHEN NOT regexp_matches(payload, '^\s*\{') THEN 'not_a_json_object'
            WHEN NOT json_valid(payload) THEN 'broken_json'
            ELSE 'no_messages_array' END AS reason,
       payload
FROM feed_replies
WHERE reply_id IN (SELECT reply_id FROM opened_replies WHERE elements IS NULL)
