-- Salaried postings per market with inverted, equal, hourly-scale (< 1000 USD) or outlying (10x off the median) pay.
WITH s AS (
  SELECT lower(trim(country)) AS country, salary_min, salary_max,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
           * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END AS usd
  FROM job_postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
m AS (SELECT country, quantile_cont(usd, 0.5) AS med FROM s GROUP BY country)
SELECT s.country, count(*)::BIGINT AS salaried, round(any_value(m.med), 2) AS median_usd,
       count(*) FILTER (WHERE salary_min > salary_max)::BIGINT AS inverted_bounds,
       count(*) FILTER (WHERE salary_min = salary_max)::BIGINT AS equal_bounds,
       count(*) FILTER (WHERE usd < 1000)::BIGINT AS hourly_scale,
       count(*) FILTER (WHERE m.med <> 0 AND (usd / m.med > 10 OR usd / m.med < 0.1))::BIGINT AS outliers
FROM s JOIN m ON m.country IS NOT DISTINCT FROM s.country GROUP BY s.country
