WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM ticker_peers WHERE shared * 200 >= in_either
), reachable(ticker, other) AS (
    SELECT ticker, ticker FROM ticker_sizes
    UNION SELECT ticker, there FROM reachable JOIN links ON here = other
)
SELECT ticker, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY ticker
