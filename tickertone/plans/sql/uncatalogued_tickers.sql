SELECT lower(ticker) AS ticker FROM price_bars EXCEPT SELECT ticker FROM catalogued_tickers
