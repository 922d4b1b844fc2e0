WITH positions AS (
    SELECT n.bar_date, sign(bullish - bearish) AS signal,
           (n.close_price - n.open_price) / nullif(n.open_price, 0) AS change
    FROM current_bars b
    JOIN rolling_days r ON r.ticker = b.ticker AND trading_day = b.bar_date AND window_days = 3
    JOIN current_bars n ON n.ticker = b.ticker AND n.bar_no = b.bar_no + 1
), days AS (
    SELECT bar_date, count(*) FILTER (signal > 0) AS longs, count(*) FILTER (signal < 0) AS shorts,
           avg(signal * change) AS mean_return
    FROM positions WHERE signal <> 0 AND change IS NOT NULL GROUP BY bar_date
)
SELECT *, product(1 + mean_return) OVER (ORDER BY bar_date) AS wealth FROM days
