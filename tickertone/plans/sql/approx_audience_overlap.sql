WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS authors
    FROM (
        SELECT DISTINCT ticker, lower(author) AS name FROM ticker_messages WHERE author IS NOT NULL
    )
    QUALIFY authors >= 20
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
       count(*) / (a.authors + b.authors - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.name = b.name AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.authors, b.authors
HAVING 10 * count(*) >= 3 * (a.authors + b.authors - count(*))
