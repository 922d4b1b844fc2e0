SELECT ticker, id, older_id, gap_seconds, floor(gap_seconds / 86400)::BIGINT AS gap_days,
       CASE WHEN gap_seconds BETWEEN 0 AND 86399 THEN 'under_a_day'
            WHEN gap_seconds >= 2 * 86400 THEN 'over_a_day' END AS gap_label
FROM neighbouring_messages WHERE older_id IS NOT NULL
