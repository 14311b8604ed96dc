-- Sample-adjusted skewness of USD and log salary per market.
WITH s AS (
  SELECT lower(trim(country)) AS country,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
           * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END AS salary_usd
  FROM job_postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND country IS NOT NULL)
SELECT country, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(salary_usd) > 0 THEN skewness(salary_usd) END AS raw_skew,
       CASE WHEN count(*) >= 3 AND stddev_pop(ln(1 + salary_usd)) > 0 THEN skewness(ln(1 + salary_usd)) END AS log_skew
FROM s GROUP BY country
