SELECT b.ticker, min(m.bar_date) AS first_missing, max(m.bar_date) AS last_missing,
       count(*) AS missing_days
FROM current_bars b
JOIN current_bars n ON n.ticker = b.ticker AND n.bar_no = b.bar_no + 1
JOIN (SELECT DISTINCT bar_date FROM price_bars) m
  ON m.bar_date > b.bar_date AND m.bar_date < n.bar_date
GROUP BY b.ticker, b.bar_date
