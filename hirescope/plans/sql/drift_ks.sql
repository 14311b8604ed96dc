-- Two-sample KS test of log salary: training rows against the 500 newest salaried gb/us rows.
WITH rows AS (
  SELECT id, lower(trim(country)) AS country,
         ln(1 + ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
                * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 ELSE 1.0 END) AS log_salary_usd
  FROM job_postings
  WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL),
salaried AS (SELECT id, log_salary_usd FROM rows),
cur_sal AS (SELECT id, log_salary_usd FROM salaried ORDER BY id DESC LIMIT 500),
vals AS (SELECT DISTINCT log_salary_usd AS v FROM (SELECT log_salary_usd FROM salaried UNION ALL SELECT log_salary_usd FROM cur_sal)),
nm AS (SELECT (SELECT count(*) FROM salaried) AS n, (SELECT count(*) FROM cur_sal) AS m),
gaps AS (
  SELECT abs((SELECT count(*) FROM salaried s WHERE s.log_salary_usd <= vals.v)::DOUBLE / nm.n
           - (SELECT count(*) FROM cur_sal c WHERE c.log_salary_usd <= vals.v)::DOUBLE / nm.m) AS gap
  FROM vals, nm),
stat AS (SELECT max(gap) AS d, any_value(n) AS n, any_value(m) AS m FROM gaps, nm),
lam AS (SELECT d, n, m, sqrt(n * m / (n + m)::DOUBLE) * d AS l FROM stat),
series AS (
  SELECT d, n, m, l,
    CASE WHEN l <= 0 THEN 1.0
         WHEN l < 1 THEN 1 - sqrt(2 * pi()) / l * (SELECT sum(exp(-((2 * k - 1) * (2 * k - 1)) * pi() * pi() / (8 * l * l))) FROM range(1, 101) t(k))
         ELSE 2 * (SELECT sum(((-1.0) ** (k - 1)) * exp(-2.0 * k * k * l * l)) FROM range(1, 101) t(k)) END AS q
  FROM lam),
ks AS (SELECT 'log_salary_usd' AS feature, 'ks' AS method, n::BIGINT AS n, m::BIGINT AS m, d AS statistic,
              least(greatest(q, 0), 1)::DOUBLE AS score FROM series)
SELECT * FROM ks
