WITH mentions AS (
    SELECT ticker, id, lower(unnest(regexp_extract_all(body,
        '(?:^|[^A-Za-z0-9])\$([A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*)', 1))) AS named
    FROM ticker_messages
), elsewhere AS (
    SELECT DISTINCT named, id FROM mentions
    WHERE named <> ticker AND named IN (SELECT ticker FROM catalogued_tickers)
)
SELECT named AS ticker, count(*) AS cross_posts, count(*) - count(m.id) AS missing,
       count(m.id) / count(*) AS coverage, max(e.id) FILTER (m.id IS NULL) AS newest_missing_id
FROM elsewhere e LEFT JOIN ticker_messages m ON m.ticker = named AND m.id = e.id
GROUP BY named
