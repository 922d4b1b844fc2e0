WITH pairs AS (
    SELECT b.ticker, window_days, horizon, sentiment,
           (h.close_price - n.open_price) / nullif(n.open_price, 0) AS growth,
           CASE WHEN h.bar_date < DATE '2017-01-01' THEN 'train'
                WHEN b.bar_date >= DATE '2017-01-01' THEN 'test' END AS period
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM current_bars) b
    JOIN current_bars n ON n.ticker = b.ticker AND n.bar_no = b.bar_no + 1
    JOIN current_bars h ON h.ticker = b.ticker AND h.bar_no = b.bar_no + horizon
    JOIN (
        SELECT ticker, trading_day, window_days,
               ln((1 + list_sum(bulls[-window_days:])) / (1 + list_sum(bears[-window_days:])))
                   AS sentiment
        FROM (
            SELECT ticker, trading_day, list(bullish) OVER week AS bulls,
                   list(bearish) OVER week AS bears, unnest([1, 2, 3, 4, 5, 6, 7]) AS window_days
            FROM counted_days
            WINDOW week AS (PARTITION BY ticker ORDER BY trading_day ROWS 6 PRECEDING)
        )
        WHERE len(bulls) >= window_days
    ) s ON s.ticker = b.ticker AND s.trading_day = b.bar_date
), figures AS (
    SELECT ticker, window_days, horizon, period, count(*) AS pairs,
           CASE WHEN count(*) >= 3 AND min(growth) < max(growth) AND min(sentiment) < max(sentiment)
                THEN corr(growth, sentiment) END AS correlation
    FROM pairs WHERE isfinite(growth) GROUP BY ALL
), best AS (
    SELECT * FROM figures WHERE period = 'train' AND pairs >= 30 AND correlation IS NOT NULL
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY ticker) - 1e-9
)
SELECT ticker, window_days, horizon, best.pairs AS train_pairs,
       best.correlation AS train_correlation, coalesce(later.pairs, 0) AS test_pairs,
       later.correlation AS test_correlation
FROM best
LEFT JOIN (SELECT * FROM figures WHERE period = 'test') later USING (ticker, window_days, horizon)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY window_days, horizon) = 1
