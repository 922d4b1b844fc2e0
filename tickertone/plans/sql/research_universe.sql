SELECT *, coalesce(messages > 100 AND watchers > 20000 AND price_days > 0, false) AS eligible
FROM (
    SELECT c.ticker, (SELECT count(*) FROM ticker_messages m WHERE m.ticker = c.ticker) AS messages,
           watchers, (SELECT count(*) FROM study_bars b WHERE b.ticker = c.ticker) AS price_days
    FROM catalogued_tickers c LEFT JOIN latest_page_facts p ON p.ticker = c.ticker
)
