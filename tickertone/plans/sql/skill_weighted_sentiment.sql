WITH settled AS (
    SELECT author, exit_date,
           CASE stance WHEN 'bullish' THEN exit_price > entry_price
                       ELSE exit_price < entry_price END AS hit
    FROM traded_calls WHERE entry_price > 0 AND exit_price IS NOT NULL
), weighted AS (
    SELECT m.ticker, m.trading_day, m.stance,
           2 * (1 + count(*) FILTER (hit)) / (2 + count(hit)) AS weight
    FROM counted_messages m
    LEFT JOIN settled s ON s.author = lower(m.author) AND s.exit_date < m.trading_day
    GROUP BY m.ticker, m.id, m.trading_day, m.stance
), days AS (
    SELECT ticker, trading_day,
           coalesce(sum(weight) FILTER (stance = 'bullish'), 0) AS bullish_weight,
           coalesce(sum(weight) FILTER (stance = 'bearish'), 0) AS bearish_weight
    FROM weighted GROUP BY ticker, trading_day
)
SELECT *, ln((1 + bullish_weight) / (1 + bearish_weight)) AS sentiment FROM days
