WITH changes AS (
    SELECT *, (close_price - open_price) / nullif(open_price, 0) AS price_change FROM study_bars
)
SELECT c.ticker, c.bar_date, c.price_change,
       CASE WHEN n.bar_no IS NULL THEN c.price_change ELSE n.price_change END AS next_day_delta
FROM changes c LEFT JOIN changes n ON n.ticker = c.ticker AND n.bar_no = c.bar_no + 1
