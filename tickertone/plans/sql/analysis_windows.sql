SELECT w.*, (
    SELECT count(*) FROM current_bars b
    WHERE b.ticker = w.ticker AND bar_date BETWEEN start_time::DATE AND end_time::DATE
) AS price_days
FROM usable_windows w
