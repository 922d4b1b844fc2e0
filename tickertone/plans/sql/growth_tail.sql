SELECT b.ticker, b.bar_date, open_price, close_price, growth AS growth_2d
FROM study_bars b JOIN study_growth g ON g.ticker = b.ticker AND g.bar_date = b.bar_date
WHERE horizon = 2
QUALIFY row_number() OVER (PARTITION BY b.ticker ORDER BY b.bar_date DESC) <= 5
