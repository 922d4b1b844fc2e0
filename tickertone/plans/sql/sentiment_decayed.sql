SELECT *, ln((1 + bullish_weight) / (1 + bearish_weight)) AS sentiment
FROM (
    SELECT d.ticker, d.trading_day,
           sum(e.bullish * pow(0.5, (d.trading_day - e.trading_day) / 3)) AS bullish_weight,
           sum(e.bearish * pow(0.5, (d.trading_day - e.trading_day) / 3)) AS bearish_weight
    FROM counted_days d
    JOIN counted_days e ON e.ticker = d.ticker AND e.trading_day <= d.trading_day
    GROUP BY d.ticker, d.trading_day
)
