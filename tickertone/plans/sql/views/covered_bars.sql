SELECT b.* FROM current_bars b JOIN usable_windows w ON w.ticker = b.ticker
WHERE bar_date BETWEEN start_time::DATE AND end_time::DATE
