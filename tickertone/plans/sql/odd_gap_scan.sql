WITH numbered AS (
    SELECT ticker, id, gap_seconds >= 48 * 3600 AS flagged,
           row_number() OVER (PARTITION BY ticker ORDER BY id DESC) AS newest_no
    FROM neighbouring_messages
)
SELECT m.ticker, count(*) AS messages, arg_min(m.id, ingest_seq) AS first_stored_id,
       max(m.id) FILTER (flagged AND newest_no % 2 = 1) AS pairwise_gap_id,
       max(m.id) FILTER (flagged) AS adjacent_gap_id
FROM ticker_messages m LEFT JOIN numbered n ON n.ticker = m.ticker AND n.id = m.id
GROUP BY m.ticker
