WITH periods AS (
    SELECT ticker, period_kind, date_trunc(period_kind, trading_day)::DATE AS period_start,
           count(*) FILTER (stance = 'bullish') AS bullish,
           count(*) FILTER (stance = 'bearish') AS bearish,
           count(DISTINCT trading_day) AS days, count(DISTINCT lower(author)) AS authors
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM counted_messages)
    GROUP BY 1, 2, 3
)
SELECT ticker, period_kind, period_start, bullish, bearish,
       ln((1 + bullish) / (1 + bearish)) AS sentiment, days AS counted_days, authors
FROM periods
