SELECT b.ticker, bar_date, bullish, bearish,
       CASE WHEN bar_date = max(bar_date) OVER (PARTITION BY b.ticker) THEN 0
            ELSE d.sentiment END AS sentiment
FROM study_bars b LEFT JOIN counted_days d ON d.ticker = b.ticker AND trading_day = bar_date
