WITH voted AS (
    SELECT ticker, trading_day, stance,
           id = max(id) OVER (PARTITION BY ticker, trading_day, lower(author)) AS votes
    FROM counted_messages WHERE author IS NOT NULL
), days AS (
    SELECT ticker, trading_day, count(*) FILTER (votes AND stance = 'bullish') AS bullish,
           count(*) FILTER (votes AND stance = 'bearish') AS bearish, count(*) AS messages
    FROM voted GROUP BY ticker, trading_day
)
SELECT ticker, trading_day, bullish, bearish, ln((1 + bullish) / (1 + bearish)) AS sentiment,
       messages
FROM days
