WITH points AS (
    SELECT ticker, count(*) AS messages, min(id) AS oldest_id,
           max(id) FILTER (gap_seconds >= 72 * 3600) AS hole_id
    FROM neighbouring_messages GROUP BY ticker
)
SELECT p.ticker, m.id AS resume_id, m.message_time AS resume_time,
       CASE WHEN messages = 1 THEN 'single' WHEN hole_id IS NULL THEN 'oldest' ELSE 'gap' END
           AS reason
FROM points p LEFT JOIN readable_messages m
  ON m.ticker = p.ticker AND m.id = CASE WHEN messages > 1 THEN coalesce(hole_id, oldest_id) END
