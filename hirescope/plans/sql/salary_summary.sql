-- Distribution summary of USD and log salary per market and measure.
WITH s AS (
  SELECT lower(trim(country)) AS country,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
           * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END AS salary_usd
  FROM job_postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
v AS (
  SELECT country, 'salary_usd' AS measure, salary_usd AS value FROM s
  UNION ALL SELECT country, 'log_salary_usd', ln(1 + salary_usd) FROM s)
SELECT country, measure, count(*)::BIGINT AS n, round(avg(value), 2) AS mean,
       round(CASE WHEN count(*) >= 2 THEN stddev_samp(value) END, 2) AS sd,
       round(min(value), 2) AS min,
       round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.5), 2) AS median,
       round(quantile_cont(value, 0.75), 2) AS q75, round(max(value), 2) AS max
FROM v GROUP BY country, measure
