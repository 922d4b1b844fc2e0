-- Signed opinions with the trade that begins within five days after them.
SELECT lower(m.author) AS author, m.stance, t.*
FROM counted_messages m
ASOF JOIN seven_bar_trades t ON t.ticker = m.ticker AND m.trading_day < t.entry_date
WHERE m.author IS NOT NULL AND t.entry_date - m.trading_day <= 5
