-- Counts over the last 1, 3 and 7 counted days, by joining numbered days.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trading_day) AS day_no
    FROM counted_days
), sums AS (
    SELECT d.ticker, d.trading_day, d.window_days,
           CASE WHEN count(*) = d.window_days THEN sum(e.bullish)::BIGINT END AS bullish,
           CASE WHEN count(*) = d.window_days THEN sum(e.bearish)::BIGINT END AS bearish
    FROM (SELECT *, unnest([1, 3, 7]) AS window_days FROM numbered) d
    JOIN numbered e
      ON e.ticker = d.ticker AND e.day_no BETWEEN d.day_no - d.window_days + 1 AND d.day_no
    GROUP BY d.ticker, d.trading_day, d.window_days
)
SELECT *, ln((1 + bullish) / (1 + bearish)) AS sentiment FROM sums
