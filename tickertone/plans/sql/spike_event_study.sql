WITH anchors AS (
    SELECT s.ticker, min(bar_no) AS bar_no, unnest(range(-5, 6)) AS bar_offset
    FROM spike_days s
    JOIN current_bars b ON b.ticker = s.ticker AND bar_date - calendar_day BETWEEN 0 AND 5
    GROUP BY s.ticker, calendar_day
), changes AS (
    SELECT bar_offset, b.close_price / nullif(p.close_price, 0) - 1 AS change
    FROM anchors a
    JOIN current_bars b ON b.ticker = a.ticker AND b.bar_no = a.bar_no + bar_offset
    JOIN current_bars p ON p.ticker = b.ticker AND p.bar_no = b.bar_no - 1
)
SELECT bar_offset::INTEGER AS bar_offset, count(*) AS spikes, avg(change) AS mean_change,
       avg(abs(change)) AS mean_abs_change
FROM changes WHERE change IS NOT NULL GROUP BY 1
