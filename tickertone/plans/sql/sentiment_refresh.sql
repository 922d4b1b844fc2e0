SELECT ticker, trading_day, bullish, bearish, ln((1 + bullish) / (1 + bearish)) AS sentiment, added
FROM refreshed_days
