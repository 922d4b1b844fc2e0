-- Least squares by way of the three pairwise correlations.
WITH moments AS (
    SELECT ticker, count(*) AS observations, avg(growth) AS mean_y, avg(short_run) AS mean_3,
           avg(long_run) AS mean_7, stddev(growth) AS sd_y, stddev(short_run) AS sd_3,
           stddev(long_run) AS sd_7, corr(growth, short_run) AS r_3, corr(growth, long_run) AS r_7,
           CASE WHEN least(count(DISTINCT growth), count(DISTINCT short_run),
                           count(DISTINCT long_run)) > 1
                 AND abs(corr(short_run, long_run)) <= 0.9999
                THEN corr(short_run, long_run) END AS r_both
    FROM bar_observations WHERE long_run IS NOT NULL GROUP BY ticker HAVING count(*) >= 30
), standardised AS (
    SELECT *, (r_3 - r_7 * r_both) / (1 - r_both * r_both) AS beta_3,
           (r_7 - r_3 * r_both) / (1 - r_both * r_both) AS beta_7
    FROM moments
)
SELECT ticker, observations,
       mean_y - beta_3 * sd_y / sd_3 * mean_3 - beta_7 * sd_y / sd_7 * mean_7 AS intercept,
       beta_3 * sd_y / sd_3 AS slope_3ma, beta_7 * sd_y / sd_7 AS slope_7ma,
       beta_3 * r_3 + beta_7 * r_7 AS r_squared
FROM standardised
