SELECT ticker, id AS max_id, older_id, older_time AS from_time, message_time AS to_time,
       gap_seconds // 86400 AS gap_days,
       (SELECT count(*) FROM current_bars b
        WHERE b.ticker = n.ticker AND bar_date > older_time::DATE AND bar_date < message_time::DATE
       ) AS price_days,
       row_number() OVER (PARTITION BY ticker ORDER BY id DESC)::INTEGER AS fill_order
FROM neighbouring_messages n WHERE gap_seconds >= 72 * 3600
