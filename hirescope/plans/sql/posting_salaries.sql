-- Midpoint, USD value and log target of every posting with both bounds.
WITH s AS (
  SELECT id, lower(trim(country)) AS country,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3) AS salary_mid
  FROM job_postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL)
SELECT id, country, salary_mid,
       salary_mid::DOUBLE * CASE country WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END AS salary_usd,
       ln(1 + salary_mid::DOUBLE * CASE country WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END) AS log_salary_usd
FROM s
