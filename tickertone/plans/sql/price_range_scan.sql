SELECT ticker, bar_date, open_price, close_price FROM study_bars
