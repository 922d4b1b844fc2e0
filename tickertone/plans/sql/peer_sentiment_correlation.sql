SELECT ticker_a, ticker_b, count(*) AS common_days,
       CASE WHEN count(DISTINCT a.sentiment) > 1 AND count(DISTINCT b.sentiment) > 1
            THEN corr(a.sentiment, b.sentiment) END AS correlation
FROM ticker_peers
JOIN counted_days a ON a.ticker = ticker_a
JOIN counted_days b ON b.ticker = ticker_b AND b.trading_day = a.trading_day
GROUP BY ticker_a, ticker_b HAVING count(*) >= 10
