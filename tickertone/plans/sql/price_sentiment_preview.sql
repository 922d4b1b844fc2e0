SELECT * FROM merged_days
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY merge_date) <= 20
