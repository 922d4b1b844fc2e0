SELECT * FROM merged_days
