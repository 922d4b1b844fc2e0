SELECT ticker, trading_day, window_days, bullish, bearish, sentiment FROM rolling_days
