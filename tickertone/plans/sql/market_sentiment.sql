WITH market AS (
    SELECT trading_day, count(DISTINCT id) FILTER (stance = 'bullish') AS bullish,
           count(DISTINCT id) FILTER (stance = 'bearish') AS bearish
    FROM counted_messages GROUP BY trading_day
), breadth AS (
    SELECT trading_day, count(*) AS tickers, count(*) FILTER (bullish > bearish) AS tickers_bullish,
           count(*) FILTER (bullish < bearish) AS tickers_bearish
    FROM counted_days GROUP BY trading_day
)
SELECT trading_day, bullish, bearish, ln((1 + bullish) / (1 + bearish)) AS sentiment, tickers,
       tickers_bullish, tickers_bearish
FROM market JOIN breadth USING (trading_day)
