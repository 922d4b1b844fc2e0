SELECT ticker, watchers, snapshot_id FROM latest_page_facts
WHERE watchers > 20000 AND ticker IN (SELECT ticker FROM catalogued_tickers)
