-- The newest version of each bar, numbered per ticker in date order.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS bar_no
FROM (
    SELECT lower(p.ticker) AS ticker, bar_date, fetch_id, volume,
           CASE WHEN isfinite(p.open_price) THEN p.open_price END AS open_price,
           CASE WHEN isfinite(p.high_price) THEN p.high_price END AS high_price,
           CASE WHEN isfinite(p.low_price) THEN p.low_price END AS low_price,
           CASE WHEN isfinite(p.close_price) THEN p.close_price END AS close_price
    FROM price_bars p
    QUALIFY row_number() OVER (PARTITION BY lower(p.ticker), bar_date ORDER BY fetch_id DESC) = 1
)
