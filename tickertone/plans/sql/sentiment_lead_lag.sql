WITH signals AS (
    SELECT b.ticker, bar_no, sentiment, unnest(range(-5, 6)) AS bar_offset
    FROM current_bars b JOIN counted_days d ON d.ticker = b.ticker AND trading_day = bar_date
), paired AS (
    SELECT s.*, (close_price - open_price) / nullif(open_price, 0) AS change
    FROM signals s JOIN current_bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + bar_offset
)
SELECT ticker, bar_offset::INTEGER AS bar_offset, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT change) > 1 AND count(DISTINCT sentiment) > 1
            THEN corr(change, sentiment) END AS correlation
FROM paired WHERE change IS NOT NULL GROUP BY 1, 2
