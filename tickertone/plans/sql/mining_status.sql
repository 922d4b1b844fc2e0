WITH numbered AS (
    SELECT *, count(*) FILTER (gap_seconds >= 72 * 3600)
                  OVER (PARTITION BY ticker ORDER BY id) AS stretch_no
    FROM neighbouring_messages
), covered AS (
    SELECT ticker, count(DISTINCT day) AS days
    FROM (
        SELECT ticker, unnest(generate_series(min(message_time)::DATE, max(message_time)::DATE,
                                              INTERVAL 1 DAY)) AS day
        FROM numbered GROUP BY ticker, stretch_no
    )
    WHERE day BETWEEN DATE '2015-06-01' AND DATE '2017-06-21'
    GROUP BY ticker
), pauses AS (
    SELECT ticker, max(id) FILTER (gap_seconds >= 48 * 3600) AS gap_id,
           CASE WHEN count(*) > 1 THEN coalesce(max(id) FILTER (gap_seconds >= 72 * 3600), min(id))
           END AS resume_id
    FROM numbered GROUP BY ticker
)
SELECT ticker, min_id, max_id, gap_id, resume_id, 752 - coalesce(days, 0) AS uncovered_days
FROM (SELECT ticker FROM catalogued_tickers UNION SELECT ticker FROM ticker_messages)
LEFT JOIN (
    SELECT ticker, min(id) AS min_id, max(id) AS max_id FROM ticker_messages GROUP BY ticker
) USING (ticker)
LEFT JOIN pauses USING (ticker)
LEFT JOIN covered USING (ticker)
