-- Forty equal-width bins of USD and log salary per market for gb and us.
WITH s AS (
  SELECT lower(trim(country)) AS country,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
           * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 ELSE 1.0 END AS salary_usd
  FROM job_postings WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
    AND lower(trim(country)) IN ('gb', 'us')),
v AS (
  SELECT country, 'salary_usd' AS measure, salary_usd AS value FROM s
  UNION ALL SELECT country, 'log_salary_usd', ln(1 + salary_usd) FROM s),
r AS (SELECT country, measure, min(value) AS lo_all, max(value) AS hi_all, (max(value) - min(value)) / 40.0 AS w
      FROM v GROUP BY 1, 2),
b AS (
  SELECT v.country, v.measure,
         CASE WHEN r.hi_all = r.lo_all THEN 1 ELSE least(floor((v.value - r.lo_all) / r.w)::INT + 1, 40) END AS bin,
         count(*) AS n
  FROM v JOIN r USING (country, measure) GROUP BY 1, 2, 3),
g AS (SELECT r.*, unnest(range(1, 41)) AS bin FROM r)
SELECT g.country, g.measure, g.bin::INTEGER AS bin, g.lo_all + (g.bin - 1) * g.w AS lo, g.lo_all + g.bin * g.w AS hi,
       coalesce(b.n, 0)::BIGINT AS n
FROM g LEFT JOIN b USING (country, measure, bin)
