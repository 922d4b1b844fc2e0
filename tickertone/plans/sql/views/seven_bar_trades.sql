-- Buying at each bar's open and selling at the close six bars later.
SELECT b.ticker, b.bar_no, b.bar_date AS entry_date, b.open_price AS entry_price,
       sold.bar_date AS exit_date, sold.close_price AS exit_price,
       (sold.close_price - b.open_price) / nullif(b.open_price, 0) AS growth
FROM current_bars b
LEFT JOIN current_bars sold ON sold.ticker = b.ticker AND sold.bar_no = b.bar_no + 6
