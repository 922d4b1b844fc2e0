SELECT ticker, messages, row_number() OVER (ORDER BY messages, ticker) AS rank_no
FROM ticker_sizes WHERE messages > 100
