SELECT ticker, id, created_at,
       row_number() OVER (PARTITION BY ticker ORDER BY created_at DESC NULLS LAST, id DESC)
           AS rank_no
FROM ticker_messages
