WITH ranked AS (
    SELECT b.ticker,
           rank() OVER (PARTITION BY b.ticker ORDER BY volume)
               + (count(*) OVER (PARTITION BY b.ticker, volume) - 1) / 2 AS x,
           rank() OVER (PARTITION BY b.ticker ORDER BY messages)
               + (count(*) OVER (PARTITION BY b.ticker, messages) - 1) / 2 AS y
    FROM current_bars b JOIN dense_days d ON d.ticker = b.ticker AND calendar_day = bar_date
    WHERE volume >= 0
)
SELECT ticker, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x, y) END AS rank_correlation
FROM ranked GROUP BY ticker
