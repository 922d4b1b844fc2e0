-- A run is a set of rows whose two row numbers differ by the same amount.
WITH numbered AS (
    SELECT ticker, lower(m.author) AS author, id, stance, message_time,
           row_number() OVER (PARTITION BY ticker, lower(m.author) ORDER BY id)
               - row_number() OVER (PARTITION BY ticker, lower(m.author), stance ORDER BY id) AS run
    FROM counted_messages m WHERE m.author IS NOT NULL
), runs AS (
    SELECT ticker, author, stance, min(id) AS first_id, arg_min(message_time, id) AS began,
           count(*) AS messages
    FROM numbered GROUP BY ticker, author, stance, run
)
SELECT ticker, first_id AS id, author, stance, lag(messages) OVER in_order AS held_messages,
       date_diff('second', lag(began) OVER in_order, began) AS held_seconds
FROM runs
WINDOW in_order AS (PARTITION BY ticker, author ORDER BY first_id)
QUALIFY held_messages IS NOT NULL
