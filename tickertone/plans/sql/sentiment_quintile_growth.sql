WITH ranked AS (
    SELECT date_trunc('month', bar_date)::DATE AS month_start, growth,
           rank() OVER (PARTITION BY date_trunc('month', bar_date) ORDER BY short_run) - 1 AS below,
           count(*) OVER (PARTITION BY date_trunc('month', bar_date)) AS total
    FROM bar_observations WHERE short_run IS NOT NULL
)
SELECT month_start, (1 + 5 * below // total)::INTEGER AS quintile, count(*) AS observations,
       avg(growth) AS mean_growth, count(*) FILTER (growth > 0) AS gains
FROM ranked GROUP BY 1, 2
