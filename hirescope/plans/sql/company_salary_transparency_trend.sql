-- Per company (spellings merged over the whole table) and month: rows and the share stating a minimum salary.
WITH named AS (
  SELECT lower(strip_accents(company)) AS merged, company, date_trunc('month', posted_date)::DATE AS month, salary_min
  FROM job_postings WHERE company IS NOT NULL AND company <> ''),
spelled AS (SELECT merged, min(company) AS company FROM named GROUP BY merged)
SELECT s.company, n.month, count(*) AS total, count(n.salary_min) AS populated,
       round(count(n.salary_min) * 100.0 / count(*), 1)::DOUBLE AS coverage_pct
FROM named n JOIN spelled s USING (merged)
GROUP BY s.company, n.month
