SELECT author, count(*) AS calls, count(*) FILTER (gain > 0) AS hits,
       count(*) FILTER (gain > 0) / count(*) AS hit_rate, avg(gain) AS mean_gain
FROM (
    SELECT author, CASE stance WHEN 'bullish' THEN growth ELSE -growth END AS gain FROM traded_calls
)
WHERE gain IS NOT NULL GROUP BY author
