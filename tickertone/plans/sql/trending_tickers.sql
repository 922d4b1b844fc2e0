WITH ranked AS (
    SELECT *, bullish + bearish AS messages,
           row_number() OVER (PARTITION BY trading_day ORDER BY bullish + bearish DESC, ticker)
               ::INTEGER AS rank_no
    FROM counted_days
)
SELECT r.trading_day, r.rank_no, r.ticker, r.messages, r.sentiment, p.rank_no AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.ticker = r.ticker AND p.trading_day = r.trading_day - 1
WHERE r.rank_no <= 10
