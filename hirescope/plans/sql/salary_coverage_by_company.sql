-- Rows stating a minimum salary per exact company name.
WITH c AS (
  SELECT company, count(*) AS total, count(salary_min) AS populated,
         round(100.0 * count(salary_min) / count(*), 1) AS coverage_pct
  FROM job_postings WHERE company IS NOT NULL AND company <> '' GROUP BY company)
SELECT company, total::BIGINT AS total, populated::BIGINT AS populated, coverage_pct::DOUBLE AS coverage_pct,
       round(100.0 - coverage_pct, 1)::DOUBLE AS missing_pct
FROM c
