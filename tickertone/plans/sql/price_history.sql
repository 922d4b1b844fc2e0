SELECT g.ticker, g.bar_date, g.growth AS growth_7d, r3.sentiment AS sentiment_3ma,
       r7.sentiment AS sentiment_7ma
FROM study_growth g
LEFT JOIN rolling_days r3
  ON r3.ticker = g.ticker AND r3.trading_day = g.bar_date AND r3.window_days = 3
LEFT JOIN rolling_days r7
  ON r7.ticker = g.ticker AND r7.trading_day = g.bar_date AND r7.window_days = 7
WHERE g.horizon = 7 AND g.ticker IN (SELECT ticker FROM catalogued_tickers)
