-- Rows stating a minimum salary per market.
SELECT lower(trim(country)) AS country, count(*)::BIGINT AS total, count(salary_min)::BIGINT AS populated,
       round(100.0 * count(salary_min) / count(*), 1)::DOUBLE AS coverage_pct,
       round(100.0 - 100.0 * count(salary_min) / count(*), 1)::DOUBLE AS missing_pct
FROM job_postings GROUP BY 1
