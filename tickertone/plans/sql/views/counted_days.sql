SELECT *, ln((1 + bullish) / (1 + bearish)) AS sentiment
FROM (
    SELECT ticker, trading_day, count(*) FILTER (stance = 'bullish') AS bullish,
           count(*) FILTER (stance = 'bearish') AS bearish
    FROM counted_messages GROUP BY ticker, trading_day
)
