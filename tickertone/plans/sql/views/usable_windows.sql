-- Each ticker's messages since its newest pause of 101 days or more.
WITH starts AS (
    SELECT ticker, count(*) AS total, min(id) AS oldest_id,
           max(id) FILTER (gap_seconds >= 101 * 86400) AS break_id
    FROM neighbouring_messages GROUP BY ticker
)
SELECT s.ticker, CASE WHEN total > 1 THEN arg_min(message_time, id) END AS start_time,
       arg_max(message_time, id) AS end_time, break_id IS NOT NULL AS after_gap,
       count(*) AS messages
FROM starts s JOIN readable_messages m
  ON m.ticker = s.ticker AND m.id >= coalesce(break_id, oldest_id)
GROUP BY s.ticker, total, break_id
