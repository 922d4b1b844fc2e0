SELECT ticker, count(*) AS messages FROM ticker_messages GROUP BY ticker
