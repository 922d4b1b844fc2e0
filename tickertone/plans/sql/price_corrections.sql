WITH originals AS (
    SELECT lower(p.ticker) AS ticker, bar_date, fetch_id,
           CASE WHEN isfinite(close_price) THEN close_price END AS first_close
    FROM price_bars p
    QUALIFY row_number() OVER (PARTITION BY lower(p.ticker), bar_date ORDER BY fetch_id) = 1
)
SELECT b.ticker, b.bar_date, o.fetch_id AS first_fetch_id, b.fetch_id AS current_fetch_id,
       first_close, close_price AS current_close,
       (close_price - first_close) / nullif(first_close, 0) AS revision
FROM current_bars b JOIN originals o ON o.ticker = b.ticker AND o.bar_date = b.bar_date
WHERE close_price IS DISTINCT FROM first_close
