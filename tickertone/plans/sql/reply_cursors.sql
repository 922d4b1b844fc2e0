WITH calls AS (
    SELECT r.reply_id, run_id, r.ticker, r.max_id, elements, e.id AS next_max_id,
           row_number() OVER (PARTITION BY run_id ORDER BY r.reply_id)::INTEGER AS call_no,
           CASE WHEN elements IS NULL THEN 'bad' WHEN elements = 0 THEN 'empty' ELSE 'ok' END
               AS status
    FROM opened_replies r
    LEFT JOIN reply_elements e ON e.reply_id = r.reply_id AND e.pos = r.elements - 1
)
SELECT c.reply_id, c.run_id, c.ticker, c.call_no, c.status, c.elements, c.next_max_id,
       CASE WHEN p.reply_id IS NOT NULL THEN coalesce(c.max_id = p.next_max_id, false) END
           AS continued
FROM calls c ASOF LEFT JOIN (SELECT * FROM calls WHERE status = 'ok') p
  ON p.run_id = c.run_id AND c.reply_id > p.reply_id
