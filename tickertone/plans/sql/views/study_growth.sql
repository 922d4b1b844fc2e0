-- Growth from the next open, seeing only the bars of the study.
SELECT b.ticker, b.bar_date, b.horizon,
       (sold.close_price - bought.open_price) / nullif(bought.open_price, 0) AS growth
FROM (SELECT *, unnest([1, 2, 7]) AS horizon FROM study_bars) b
LEFT JOIN study_bars bought ON bought.ticker = b.ticker AND bought.bar_no = b.bar_no + 1
LEFT JOIN study_bars sold ON sold.ticker = b.ticker AND sold.bar_no = b.bar_no + b.horizon
