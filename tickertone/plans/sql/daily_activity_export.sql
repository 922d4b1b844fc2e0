SELECT ticker, calendar_day, messages FROM dense_days
