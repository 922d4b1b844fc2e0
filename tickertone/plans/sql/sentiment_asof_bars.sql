SELECT b.ticker, bar_date, trading_day, sentiment, (bar_date - trading_day)::INTEGER AS age_days
FROM current_bars b ASOF LEFT JOIN counted_days d ON d.ticker = b.ticker AND bar_date > trading_day
