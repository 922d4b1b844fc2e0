SELECT g.ticker, window_days, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT growth) > 1 AND count(DISTINCT sentiment) > 1
            THEN corr(growth, sentiment) END AS correlation
FROM study_growth g JOIN rolling_days r ON r.ticker = g.ticker AND trading_day = bar_date
WHERE horizon = 7 AND growth IS NOT NULL AND sentiment IS NOT NULL
GROUP BY g.ticker, window_days
