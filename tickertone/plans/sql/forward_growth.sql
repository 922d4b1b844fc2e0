SELECT ticker, bar_date, horizon, growth FROM study_growth
