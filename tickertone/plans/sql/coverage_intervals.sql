SELECT ticker, stretch_no::INTEGER AS stretch_no, min(id) AS first_id, max(id) AS last_id,
       min(message_time) AS first_time, max(message_time) AS last_time, count(*) AS messages
FROM (
    SELECT *, 1 + count(*) FILTER (gap_seconds >= 72 * 3600) OVER (PARTITION BY ticker ORDER BY id)
                  AS stretch_no
    FROM neighbouring_messages
)
GROUP BY 1, 2
