-- Bars of any date with the growth that followed and their smoothed sentiment.
SELECT b.ticker, b.bar_date, t.growth, r3.sentiment AS short_run, r7.sentiment AS long_run
FROM current_bars b
JOIN seven_bar_trades t ON t.ticker = b.ticker AND t.bar_no = b.bar_no + 1
JOIN rolling_days r3 ON r3.ticker = b.ticker AND r3.trading_day = b.bar_date AND r3.window_days = 3
JOIN rolling_days r7 ON r7.ticker = b.ticker AND r7.trading_day = b.bar_date AND r7.window_days = 7
WHERE t.growth IS NOT NULL
