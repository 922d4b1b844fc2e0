WITH nights AS (
    SELECT b.ticker, b.bar_date, count(*) FILTER (stance = 'bullish') AS bullish,
           count(*) FILTER (stance = 'bearish') AS bearish,
           (b.open_price - p.close_price) / nullif(p.close_price, 0) AS opening_gap
    FROM current_bars b
    JOIN current_bars p ON p.ticker = b.ticker AND p.bar_no = b.bar_no - 1
    LEFT JOIN counted_messages m
      ON m.ticker = b.ticker AND message_time >= p.bar_date + INTERVAL 20 HOUR
     AND message_time < b.bar_date + INTERVAL 12 HOUR
    GROUP BY b.ticker, b.bar_date, b.open_price, p.close_price
)
SELECT ticker, bar_date, bullish, bearish, ln((1 + bullish) / (1 + bearish)) AS sentiment,
       opening_gap
FROM nights
