WITH with_past AS (
    SELECT d.ticker, d.calendar_day, d.messages, min(e.calendar_day) AS first_day,
           coalesce(sum(e.messages) FILTER (e.calendar_day >= d.calendar_day - 28), 0) AS recent
    FROM active_days d JOIN active_days e ON e.ticker = d.ticker AND e.calendar_day < d.calendar_day
    WHERE d.messages >= 10
    GROUP BY d.ticker, d.calendar_day, d.messages
)
SELECT ticker, calendar_day, messages, recent / 28 AS baseline
FROM with_past WHERE calendar_day - first_day >= 28 AND messages * 28 >= 3 * recent
