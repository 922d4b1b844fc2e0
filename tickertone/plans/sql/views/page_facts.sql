-- The stream id and the watcher count of every visit.
WITH bare AS (
    SELECT lower(ticker) AS ticker, snapshot_id, fetched_at,
           regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html
    FROM symbol_pages
), texts AS (
    SELECT *,
           regexp_extract(html, '<[^<>]*\sdata-id\s*=\s*["'']([^"'']*)', 1) AS stream_text,
           regexp_extract(html,
               '<a\s(?:[^>]*\s)?class\s*=\s*["''](?:[^"'']*\s)?watchers-top(?:\s[^"'']*)?["'']'
               || '[^>]*>([^<]*)', 1) AS link_text
    FROM bare
)
SELECT ticker, snapshot_id, fetched_at, nullif(stream_text, '') AS stream_id,
       try_cast(regexp_extract(replace(string_split(link_text, chr(10))[2], ',', ''),
                               '^\s*(\d+)\s*$', 1) AS BIGINT) AS watchers
FROM texts
