SELECT ticker, trading_day, 'bullish' AS stance, bullish AS messages,
       bullish / (bullish + bearish) AS day_share
FROM counted_days
UNION ALL
SELECT ticker, trading_day, 'bearish', bearish, bearish / (bullish + bearish) FROM counted_days
