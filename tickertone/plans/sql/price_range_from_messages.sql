SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume FROM covered_bars
