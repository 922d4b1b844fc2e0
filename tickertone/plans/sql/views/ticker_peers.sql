WITH pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared
    FROM ticker_messages a JOIN ticker_messages b ON a.id = b.id AND a.ticker < b.ticker
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT pairs.*, a.messages + b.messages - shared AS in_either
FROM pairs JOIN ticker_sizes a ON a.ticker = ticker_a JOIN ticker_sizes b ON b.ticker = ticker_b
