-- Messages on every day from a ticker's first to its last.
WITH calendar AS (
    SELECT ticker,
           unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY)) AS midnight
    FROM active_days GROUP BY ticker
)
SELECT c.ticker, midnight::DATE AS calendar_day, coalesce(a.messages, 0) AS messages
FROM calendar c LEFT JOIN active_days a ON a.ticker = c.ticker AND a.calendar_day = midnight::DATE
