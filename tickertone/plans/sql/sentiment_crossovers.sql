WITH compared AS (
    SELECT s.ticker, s.trading_day,
           (1 + s.bullish) * (1 + l.bearish) - (1 + l.bullish) * (1 + s.bearish) AS excess
    FROM rolling_days s JOIN rolling_days l ON l.ticker = s.ticker AND l.trading_day = s.trading_day
    WHERE s.window_days = 3 AND l.window_days = 7
), reversals AS (
    SELECT * FROM compared WHERE excess <> 0
    QUALIFY sign(excess) <> lag(sign(excess)) OVER (PARTITION BY ticker ORDER BY trading_day)
)
SELECT r.ticker, trading_day, CASE WHEN excess > 0 THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN t.entry_date - trading_day <= 5 THEN t.entry_date END AS entry_date,
       CASE WHEN t.entry_date - trading_day <= 5 THEN growth END AS growth_7d
FROM reversals r
ASOF LEFT JOIN seven_bar_trades t ON t.ticker = r.ticker AND trading_day < t.entry_date
